-- Last log row per pipeline and run by run_log_id.
SELECT pipeline_name, run_id, arg_max(status, run_log_id) AS status, arg_max(message, run_log_id) AS message,
       arg_max(row_count, run_log_id) AS row_count, max(run_log_id) AS last_run_log_id,
       arg_max(started_utc_dt, run_log_id) AS last_log_ts_utc
FROM run_log GROUP BY pipeline_name, run_id
ORDER BY last_run_log_id DESC
