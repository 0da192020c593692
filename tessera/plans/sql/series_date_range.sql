-- First and last date of each described series.
SELECT o.series_id, any_value(d.series_name) AS series_name, min(o.observation_date) AS first_date,
       max(o.observation_date) AS last_date
FROM observations o JOIN series_dim d ON d.series_id = o.series_id GROUP BY o.series_id
