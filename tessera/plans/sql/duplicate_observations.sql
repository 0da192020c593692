-- Keys stored more than once among described series.
SELECT o.series_id, d.series_name, o.observation_date, count(*) AS row_count
FROM observations o JOIN series_dim d ON d.series_id = o.series_id
WHERE o.observation_date IS NOT NULL
GROUP BY o.series_id, d.series_name, o.observation_date HAVING count(*) > 1
