-- Latest valid date per series and its (largest) value.
WITH v AS (SELECT * FROM observations
           WHERE NOT is_missing AND observation_value IS NOT NULL AND observation_date IS NOT NULL),
     l AS (SELECT series_id, max(observation_date) AS latest_date FROM v GROUP BY series_id)
SELECT l.series_id, l.latest_date, max(v.observation_value) AS latest_value
FROM l JOIN v ON v.series_id = l.series_id AND v.observation_date = l.latest_date
GROUP BY l.series_id, l.latest_date
