SELECT snapshot_hour, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT snapshot_time) AS BIGINT) AS n_snapshots,
       CAST(count(DISTINCT icao24) AS BIGINT) AS n_aircraft,
       CAST(count(*) FILTER (WHERE on_ground = false) AS BIGINT) AS airborne,
       CAST(count(*) FILTER (WHERE on_ground = true) AS BIGINT) AS grounded,
       CAST(count(*) FILTER (WHERE on_ground IS NULL) AS BIGINT) AS unknown
FROM silver GROUP BY snapshot_hour
