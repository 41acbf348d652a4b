SELECT CAST(count(*) FILTER (WHERE callsign IS NULL) AS BIGINT) AS n_null,
       CAST(count(callsign) AS BIGINT) AS n_non_null,
       CAST(count(*) FILTER (WHERE callsign <> '') AS BIGINT) AS n_non_empty,
       CAST(count(*) FILTER (WHERE regexp_matches(callsign, '[^\s]')) AS BIGINT) AS n_non_blank
FROM silver
