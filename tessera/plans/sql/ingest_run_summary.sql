-- Per bronze run, from its per-series log rows.
SELECT run_id, count(*) FILTER (WHERE status = 'SUCCESS') AS success_count,
       count(*) FILTER (WHERE status = 'FAILED') AS error_count,
       CASE WHEN count(*) FILTER (WHERE status = 'FAILED') > 0 THEN 'FAILED' ELSE 'SUCCESS' END AS status,
       count(*) FILTER (WHERE status = 'SUCCESS') AS row_count
FROM run_log WHERE pipeline_name = 'load_bronze_fred_raw' AND series_id IS NOT NULL
GROUP BY run_id
