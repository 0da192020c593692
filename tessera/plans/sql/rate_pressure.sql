-- Rates with an inverted-curve flag.
SELECT month_key, dff_avg, sofr_avg, t10y2y_avg, t10y2y_avg < 0 AS inverted FROM monthly_fact
