-- Count, range and mean of the stored stress index.
SELECT count(stress_index) AS scored_months, min(stress_index) AS min_stress, max(stress_index) AS max_stress,
       avg(CAST(stress_index AS DOUBLE)) AS mean_stress
FROM monthly_fact
