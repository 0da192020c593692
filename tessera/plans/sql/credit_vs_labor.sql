-- Consumer credit in trillions and its growth against the month-end a year earlier.
WITH f AS (
    SELECT *, CAST(strftime(last_day(strptime(CAST(month_key AS VARCHAR), '%Y%m%d')::DATE - INTERVAL 12 MONTH), '%Y%m%d') AS INTEGER) AS year_ago_key
    FROM monthly_fact
)
SELECT f.month_key, CAST(f.consumer_credit_total AS DOUBLE) / 1000000.0 AS credit_trillions, f.year_ago_key,
       CASE WHEN p.consumer_credit_total IS NULL OR f.consumer_credit_total IS NULL OR p.consumer_credit_total = 0 THEN NULL
            ELSE 100.0 * (CAST(f.consumer_credit_total AS DOUBLE) / CAST(p.consumer_credit_total AS DOUBLE) - 1.0) END AS credit_yoy_pct,
       f.unemployment_rate, f.cc_delinquency_rate
FROM f LEFT JOIN monthly_fact p ON p.month_key = f.year_ago_key
