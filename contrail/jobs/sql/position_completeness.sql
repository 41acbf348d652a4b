SELECT CAST(count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS BIGINT) AS with_position,
       CAST(count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS BIGINT) AS without_position,
       CAST(count(*) FILTER (WHERE latitude IS NULL) AS BIGINT) AS missing_latitude
FROM silver
