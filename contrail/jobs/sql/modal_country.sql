SELECT coalesce((
    SELECT origin_country FROM silver WHERE origin_country IS NOT NULL
    GROUP BY origin_country ORDER BY count(*) DESC, origin_country ASC LIMIT 1
), 'No disponible') AS top_country
