SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE on_ground = false) AS BIGINT) AS airborne,
       CAST(count(*) FILTER (WHERE on_ground = true) AS BIGINT) AS grounded,
       CAST(count(*) FILTER (WHERE on_ground IS NULL) AS BIGINT) AS unknown,
       round(100.0 * count(*) FILTER (WHERE on_ground = false) / nullif(count(*), 0), 2) AS pct_airborne,
       round(100.0 * count(*) FILTER (WHERE on_ground = true) / nullif(count(*), 0), 2) AS pct_grounded
FROM silver
