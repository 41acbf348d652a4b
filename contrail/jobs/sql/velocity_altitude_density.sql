SELECT CAST(floor(baro_altitude / 1000) AS INTEGER) AS altitude_bin,
       CAST(floor(velocity / 25) AS INTEGER) AS velocity_bin,
       CAST(count(*) AS BIGINT) AS n
FROM silver WHERE velocity > 0 AND baro_altitude >= 0
GROUP BY 1, 2
