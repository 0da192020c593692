-- Pairs of series whose monthly values correlate by 0.7 or more over the 60
-- months or more that they share.
WITH v AS (
    SELECT series_id, native_frequency, CAST(strftime(last_day(observation_date), '%Y%m%d') AS INTEGER) AS month_key,
           CAST(CAST(observation_value AS DECIMAL(38, 6)) * 1000000 AS HUGEINT) AS u
    FROM observations
    WHERE NOT is_missing AND observation_value IS NOT NULL AND observation_date IS NOT NULL
), g AS (
    SELECT series_id, native_frequency, month_key, sum(u) AS s, count(*) AS n, max(u) AS mx
    FROM v GROUP BY ALL
), panel AS (
SELECT series_id, native_frequency, month_key,
    CASE WHEN native_frequency IN ('D', 'W')
         THEN CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS BIGINT) * CAST(0.000001 AS DECIMAL(18, 6)) AS DECIMAL(18, 6))
         ELSE CAST(CAST(mx AS BIGINT) * CAST(0.000001 AS DECIMAL(18, 6)) AS DECIMAL(18, 6)) END AS value,
    n AS n_points
FROM g
), pairs AS (
    SELECT a.series_id AS series_a, a.native_frequency AS frequency_a, b.series_id AS series_b, b.native_frequency AS frequency_b,
           count(*) AS months, min(a.value) < max(a.value) AND min(b.value) < max(b.value) AS both_move,
           corr(CAST(a.value AS DOUBLE), CAST(b.value AS DOUBLE)) AS correlation
    FROM panel a JOIN panel b ON a.month_key = b.month_key AND (a.series_id, a.native_frequency) < (b.series_id, b.native_frequency)
    GROUP BY 1, 2, 3, 4
)
SELECT series_a, frequency_a, series_b, frequency_b, correlation, months
FROM pairs WHERE months >= 60 AND both_move AND correlation >= 0.7
