SELECT * FROM silver WHERE longitude IS NOT NULL AND latitude IS NOT NULL
