SELECT origin_country, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE on_ground = false) AS BIGINT) AS airborne,
       CAST(count(*) FILTER (WHERE on_ground = true) AS BIGINT) AS grounded,
       CAST(count(*) FILTER (WHERE on_ground IS NULL) AS BIGINT) AS unknown,
       CAST(count(DISTINCT icao24) AS BIGINT) AS n_aircraft,
       round(100.0 * count(*) FILTER (WHERE on_ground = false) / count(*), 2) AS pct_airborne
FROM silver WHERE origin_country IS NOT NULL GROUP BY origin_country
