-- Rows per series, every row counted.
SELECT series_id, count(*) AS row_count FROM observations GROUP BY series_id
