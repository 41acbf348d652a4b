-- One validation row per landed file; copies are byte-identical bodies.
WITH parsed AS (
    SELECT payload_id, feed, landed_at, body,
           coalesce(json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false) AS readable
    FROM state_payloads
),
sized AS (
    SELECT payload_id, feed, landed_at, body, readable,
           CASE WHEN readable THEN CAST(json_extract(TRY_CAST(body AS JSON), '$.states') AS JSON[]) END AS states,
           CASE WHEN readable THEN TRY_CAST(json_extract_string(TRY_CAST(body AS JSON), '$.time') AS BIGINT) END AS t
    FROM parsed
),
classified AS (
    SELECT payload_id, feed, landed_at, body,
           CASE WHEN NOT readable THEN 'corrupt'
                WHEN coalesce(len(states), 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
           make_timestamp(t * 1000000) AS server_time, states
    FROM sized
)
SELECT payload_id, feed, status, server_time, n_states, n_short, n_long,
       CASE WHEN first_id <> payload_id THEN first_id END AS duplicate_of
FROM (
SELECT payload_id, feed, status, server_time,
       CAST(CASE WHEN status = 'ok' THEN len(states) ELSE 0 END AS INTEGER) AS n_states,
       CAST(CASE WHEN status = 'ok' THEN len(list_filter(states, lambda s: json_array_length(s) < 17)) ELSE 0 END
            AS INTEGER) AS n_short,
       CAST(CASE WHEN status = 'ok' THEN len(list_filter(states, lambda s: json_array_length(s) > 17)) ELSE 0 END
            AS INTEGER) AS n_long,
       (SELECT o.payload_id FROM classified o WHERE o.body = c.body
        ORDER BY o.landed_at, o.payload_id LIMIT 1) AS first_id
FROM classified c
)
