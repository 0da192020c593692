-- One health line per series.
WITH d AS (
    SELECT series_id, observation_date, count(*) AS c FROM observations
    WHERE observation_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1
), dup AS (SELECT series_id, count(*) AS duplicate_keys FROM d GROUP BY series_id)
SELECT o.series_id, count(*) AS rows,
       count(*) FILTER (WHERE is_missing) AS missing_rows,
       count(*) FILTER (WHERE NOT is_missing AND observation_value IS NULL) AS unparsed_rows,
       count(*) FILTER (WHERE observation_date IS NULL) AS null_date_rows,
       coalesce(any_value(dup.duplicate_keys), 0) AS duplicate_keys,
       CAST(count(*) FILTER (WHERE is_missing) AS DOUBLE) / count(*) AS missing_rate,
       min(observation_date) AS first_date, max(observation_date) AS last_date
FROM observations o LEFT JOIN dup ON dup.series_id = o.series_id
GROUP BY o.series_id
