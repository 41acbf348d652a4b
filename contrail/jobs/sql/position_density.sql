SELECT CAST(least(floor(longitude / 10), 17) AS INTEGER) AS lon_bin,
       CAST(least(floor(latitude / 10), 8) AS INTEGER) AS lat_bin,
       CAST(count(*) AS BIGINT) AS n
FROM silver
WHERE longitude IS NOT NULL AND latitude IS NOT NULL
  AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
GROUP BY 1, 2
