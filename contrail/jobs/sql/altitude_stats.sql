SELECT 'baro_altitude' AS altitude, avg(baro_altitude) AS mean, min(baro_altitude) AS min,
       max(baro_altitude) AS max, CAST(count(*) - count(baro_altitude) AS BIGINT) AS n_missing,
       round(100.0 * (count(*) - count(baro_altitude)) / nullif(count(*), 0), 2) AS pct_missing
FROM silver
UNION ALL
SELECT 'geo_altitude', avg(geo_altitude), min(geo_altitude), max(geo_altitude),
       CAST(count(*) - count(geo_altitude) AS BIGINT),
       round(100.0 * (count(*) - count(geo_altitude)) / nullif(count(*), 0), 2)
FROM silver
