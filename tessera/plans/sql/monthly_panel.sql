-- Long-form monthly panel: D and W series take the month's mean, others the
-- maximum, rounded half away from zero to 6 places.
WITH v AS (
    SELECT series_id, native_frequency, CAST(strftime(last_day(observation_date), '%Y%m%d') AS INTEGER) AS month_key,
           CAST(CAST(observation_value AS DECIMAL(38, 6)) * 1000000 AS HUGEINT) AS u
    FROM observations
    WHERE NOT is_missing AND observation_value IS NOT NULL AND observation_date IS NOT NULL
), g AS (
    SELECT series_id, native_frequency, month_key, sum(u) AS s, count(*) AS n, max(u) AS mx
    FROM v GROUP BY ALL
)
SELECT series_id, native_frequency, month_key,
    CASE WHEN native_frequency IN ('D', 'W')
         THEN CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS BIGINT) * CAST(0.000001 AS DECIMAL(18, 6)) AS DECIMAL(18, 6))
         ELSE CAST(CAST(mx AS BIGINT) * CAST(0.000001 AS DECIMAL(18, 6)) AS DECIMAL(18, 6)) END AS value,
    n AS n_points
FROM g
