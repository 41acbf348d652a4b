SELECT CAST(row_number() OVER (ORDER BY n DESC, origin_country ASC) AS INTEGER) AS rank, origin_country, n
FROM (SELECT origin_country, CAST(count(*) AS BIGINT) AS n FROM silver
      WHERE origin_country IS NOT NULL GROUP BY origin_country
      ORDER BY n DESC, origin_country ASC LIMIT 10)
