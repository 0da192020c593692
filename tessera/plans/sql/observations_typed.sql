-- Flattened payload rows typed: '.' is missing, other text converted leniently,
-- catalog frequency (alphabetically smallest listing) or 'U'.
WITH f AS (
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
), c AS (SELECT series_id, min(native_frequency) AS freq FROM series_catalog GROUP BY series_id)
SELECT f.raw_id, f.run_id, f.series_id, f.position, f.observation_date,
       CASE WHEN f.value_text = '.' THEN NULL ELSE TRY_CAST(trim(f.value_text) AS DECIMAL(18, 6)) END AS observation_value,
       coalesce(f.value_text = '.', false) AS is_missing,
       coalesce(c.freq, 'U') AS native_frequency
FROM f LEFT JOIN c ON c.series_id = f.series_id
