SELECT quantile_cont(velocity, 0.25) AS p25, quantile_cont(velocity, 0.5) AS p50,
       quantile_cont(velocity, 0.75) AS p75
FROM silver
