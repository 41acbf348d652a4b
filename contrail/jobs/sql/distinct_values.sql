SELECT 'on_ground' AS column_name, CAST(on_ground AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n
FROM silver GROUP BY on_ground
UNION ALL
SELECT 'spi', CAST(spi AS VARCHAR), CAST(count(*) AS BIGINT) FROM silver GROUP BY spi
UNION ALL
SELECT 'position_source', CAST(position_source AS VARCHAR), CAST(count(*) AS BIGINT)
FROM silver GROUP BY position_source
