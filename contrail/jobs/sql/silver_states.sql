-- Stored Silver states from the source tables: landed files flattened and typed, the
-- older history appended, each (icao24, snapshot_time) kept from its earliest batch.
WITH payload AS (
    SELECT payload_id, landed_at, TRY_CAST(body AS JSON) AS j
    FROM state_payloads
    WHERE coalesce(json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false)
),
vectors AS (
    SELECT payload_id, landed_at,
           TRY_CAST(json_extract_string(j, '$.time') AS BIGINT) AS t,
           unnest(CAST(json_extract(j, '$.states') AS JSON[])) AS v,
           generate_subscripts(CAST(json_extract(j, '$.states') AS JSON[]), 1) - 1 AS state_index
    FROM payload
),
fields AS (
    SELECT payload_id, state_index, landed_at, t,
           json_extract_string(v, '$[0]') AS f0, json_extract_string(v, '$[1]') AS f1,
           json_extract_string(v, '$[2]') AS f2, json_extract_string(v, '$[3]') AS f3,
           json_extract_string(v, '$[4]') AS f4, json_extract_string(v, '$[5]') AS f5,
           json_extract_string(v, '$[6]') AS f6, json_extract_string(v, '$[7]') AS f7,
           json_extract_string(v, '$[8]') AS f8, json_extract_string(v, '$[9]') AS f9,
           json_extract_string(v, '$[10]') AS f10, json_extract_string(v, '$[11]') AS f11,
           json_extract_string(v, '$[12]') AS f12, json_extract_string(v, '$[13]') AS f13,
           json_extract_string(v, '$[14]') AS f14, json_extract_string(v, '$[15]') AS f15,
           json_extract_string(v, '$[16]') AS f16
    FROM vectors
),
landed_rows AS (
    SELECT CAST(payload_id AS BIGINT) AS payload_id, CAST(state_index AS INTEGER) AS state_index,
           f0 AS icao24, f1 AS callsign, f2 AS origin_country,
           TRY_CAST(f3 AS BIGINT) AS time_position, TRY_CAST(f4 AS BIGINT) AS last_contact,
           TRY_CAST(f5 AS DOUBLE) AS longitude, TRY_CAST(f6 AS DOUBLE) AS latitude,
           TRY_CAST(f7 AS DOUBLE) AS baro_altitude,
           CASE lower(f8) WHEN 'true' THEN true WHEN 'false' THEN false END AS on_ground,
           TRY_CAST(f9 AS DOUBLE) AS velocity, TRY_CAST(f10 AS DOUBLE) AS true_track,
           TRY_CAST(f11 AS DOUBLE) AS vertical_rate, TRY_CAST(TRY_CAST(f12 AS JSON) AS INTEGER[]) AS sensors,
           TRY_CAST(f13 AS DOUBLE) AS geo_altitude, f14 AS squawk,
           CASE lower(f15) WHEN 'true' THEN true WHEN 'false' THEN false END AS spi,
           TRY_CAST(f16 AS INTEGER) AS position_source,
           make_timestamp(t * 1000000) AS server_timestamp,
           CAST(landed_at AS TIMESTAMP) AS extraction_timestamp
    FROM fields
),
history_rows AS (
    SELECT DISTINCT CAST(NULL AS BIGINT) AS payload_id, CAST(NULL AS INTEGER) AS state_index,
           icao24, callsign, origin_country, time_position, last_contact, longitude, latitude,
           baro_altitude, on_ground, velocity, true_track, vertical_rate, sensors, geo_altitude,
           squawk, spi, position_source, CAST(server_timestamp AS TIMESTAMP) AS server_timestamp,
           CAST(extraction_timestamp AS TIMESTAMP) AS extraction_timestamp
    FROM bronze_states
),
typed AS (
    SELECT payload_id, state_index, icao24, callsign, origin_country,
           make_timestamp(time_position * 1000000) AS time_position,
           make_timestamp(last_contact * 1000000) AS last_contact,
           CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
           CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
           CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END AS baro_altitude,
           on_ground,
           CASE WHEN isnan(velocity) THEN NULL ELSE velocity END AS velocity,
           CASE WHEN isnan(true_track) THEN NULL ELSE true_track END AS true_track,
           CASE WHEN isnan(vertical_rate) THEN NULL ELSE vertical_rate END AS vertical_rate,
           sensors,
           CASE WHEN isnan(geo_altitude) THEN NULL ELSE geo_altitude END AS geo_altitude,
           squawk, spi, position_source, server_timestamp, extraction_timestamp,
           date_trunc('second', coalesce(server_timestamp, extraction_timestamp)) AS snapshot_time
    FROM (SELECT * FROM landed_rows UNION ALL SELECT * FROM history_rows)
),
ranked AS (
    SELECT *, strftime(snapshot_time, '%Y-%m-%d-%H') AS snapshot_hour,
           min(extraction_timestamp) OVER (PARTITION BY icao24, snapshot_time) AS first_extraction
    FROM typed
)
SELECT payload_id, state_index, icao24, callsign, origin_country, time_position, last_contact,
       longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, sensors,
       geo_altitude, squawk, spi, position_source, server_timestamp, extraction_timestamp,
       snapshot_time, snapshot_hour
FROM ranked
WHERE extraction_timestamp = first_extraction
