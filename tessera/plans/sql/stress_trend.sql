-- Level and direction of each scored month against the previous scored month.
WITH s AS (SELECT month_key, stress_index, lag(stress_index) OVER (ORDER BY month_key) AS previous_stress
           FROM monthly_fact WHERE stress_index IS NOT NULL)
SELECT month_key, stress_index,
       CASE WHEN stress_index > 0 THEN 'above' WHEN stress_index < 0 THEN 'below' ELSE 'at' END AS level,
       previous_stress,
       CASE WHEN previous_stress IS NULL THEN NULL WHEN stress_index > previous_stress THEN 'rising'
            WHEN stress_index < previous_stress THEN 'easing' ELSE 'flat' END AS direction
FROM s ORDER BY month_key
