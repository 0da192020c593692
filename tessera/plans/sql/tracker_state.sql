-- Attempts and latest attempt per run and pipeline in the load tracker.
SELECT run_id, pipeline_name, count(*) AS attempts,
       arg_max(status, silver_load_tracker_id) AS status,
       arg_max(total_rows_staged, silver_load_tracker_id) AS total_rows_staged,
       arg_max(total_rows_inserted, silver_load_tracker_id) AS total_rows_inserted,
       arg_max(total_rows_updated, silver_load_tracker_id) AS total_rows_updated,
       arg_max(error_message, silver_load_tracker_id) AS error_message,
       arg_max(started_utc_dt, silver_load_tracker_id) AS started_utc_dt,
       arg_max(finished_utc_dt, silver_load_tracker_id) AS finished_utc_dt,
       bool_or(coalesce(status = 'SUCCESS', false)) AS has_success
FROM load_tracker GROUP BY run_id, pipeline_name
