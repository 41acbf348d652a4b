SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE on_ground = false) AS BIGINT) AS airborne,
       CAST(count(*) FILTER (WHERE on_ground = true) AS BIGINT) AS grounded,
       round(avg(velocity), 2) AS avg_velocity,
       round(avg(baro_altitude), 2) AS avg_baro_altitude,
       coalesce((SELECT origin_country FROM silver WHERE origin_country IS NOT NULL
                 GROUP BY origin_country ORDER BY count(*) DESC, origin_country ASC LIMIT 1),
                'No disponible') AS top_country
FROM silver
