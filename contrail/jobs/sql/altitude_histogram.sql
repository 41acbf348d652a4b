WITH vals AS (SELECT baro_altitude AS x FROM silver WHERE baro_altitude >= 0 AND baro_altitude IS NOT NULL),
ends AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
         FROM vals HAVING count(*) > 0),
binned AS (SELECT CAST(least(floor((x - lo) / (hi - lo) * 40), 39) AS INTEGER) AS bin
           FROM vals, ends)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + b.bin * ((hi - lo) / 40) AS lo,
       lo + (b.bin + 1) * ((hi - lo) / 40) AS hi,
       CAST((SELECT count(*) FROM binned WHERE binned.bin = b.bin) AS BIGINT) AS n
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(40)) b, ends
