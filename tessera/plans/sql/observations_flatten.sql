-- One row per observations element with a valid yyyy-MM-dd date, from valid JSON payloads.
WITH p AS (
    SELECT raw_id, run_id, series_id, ingestion_ts_utc, json_extract(response_json, '$.observations[*]') AS arr
    FROM payloads WHERE json_valid(response_json)
), e AS (
    SELECT raw_id, run_id, series_id, ingestion_ts_utc, unnest(arr) AS el,
           generate_subscripts(arr, 1) - 1 AS pos
    FROM p
), t AS (
    SELECT raw_id, run_id, series_id, ingestion_ts_utc, CAST(pos AS INTEGER) AS position,
           json_extract_string(el, '$.date') AS d, json_extract_string(el, '$.value') AS value_text
    FROM e
)
SELECT raw_id, run_id, series_id, ingestion_ts_utc, position,
       CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS observation_date, value_text
FROM t
WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
