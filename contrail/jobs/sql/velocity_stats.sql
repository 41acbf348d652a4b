SELECT avg(velocity) AS mean, min(velocity) AS min, max(velocity) AS max,
       CAST(count(*) - count(velocity) AS BIGINT) AS n_missing,
       round(100.0 * (count(*) - count(velocity)) / nullif(count(*), 0), 2) AS pct_missing
FROM silver
