-- Mean and sample standard deviation of each stress component in the stored fact.
SELECT 'unemployment_rate' AS component, count(unemployment_rate) AS n, avg(CAST(unemployment_rate AS DOUBLE)) AS mean, stddev_samp(CAST(unemployment_rate AS DOUBLE)) AS sd FROM monthly_fact
UNION ALL SELECT 'cc_delinquency_rate', count(cc_delinquency_rate), avg(CAST(cc_delinquency_rate AS DOUBLE)), stddev_samp(CAST(cc_delinquency_rate AS DOUBLE)) FROM monthly_fact
UNION ALL SELECT 'dff_avg', count(dff_avg), avg(CAST(dff_avg AS DOUBLE)), stddev_samp(CAST(dff_avg AS DOUBLE)) FROM monthly_fact
UNION ALL SELECT 't10y2y_avg', count(t10y2y_avg), avg(CAST(t10y2y_avg AS DOUBLE)), stddev_samp(CAST(t10y2y_avg AS DOUBLE)) FROM monthly_fact
