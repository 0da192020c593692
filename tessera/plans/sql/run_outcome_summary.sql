-- Runs per pipeline by the status of their last log row.
WITH f AS (SELECT pipeline_name, run_id, arg_max(status, run_log_id) AS s FROM run_log GROUP BY ALL)
SELECT pipeline_name, count(*) AS runs, count(*) FILTER (WHERE s = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE s = 'FAILED') AS failed,
       count(*) FILTER (WHERE s IS NULL OR s NOT IN ('SUCCESS', 'FAILED')) AS unfinished
FROM f GROUP BY pipeline_name
