-- Final state, first failing task, retries and duration per workflow run.
WITH t AS (
    SELECT run_id, task_key, arg_max(state, attempt) AS final_state,
           count(*) FILTER (WHERE attempt > 1) AS retries, min(started_at) AS started_at, max(ended_at) AS ended_at,
           CASE task_key WHEN 'bronze_ingest' THEN 1 WHEN 'silver_merge' THEN 2 WHEN 'gold_refresh' THEN 3 ELSE 4 END AS rk
    FROM workflow_runs GROUP BY 1, 2
), r AS (
    SELECT run_id,
           arg_min(final_state, rk) FILTER (WHERE final_state <> 'SUCCESS') AS fail_state,
           arg_min(task_key, rk) FILTER (WHERE final_state <> 'SUCCESS') AS failed_task,
           sum(retries) AS retries, min(started_at) AS started_at, max(ended_at) AS ended_at,
           bool_or(final_state = 'RUNNING') AS running
    FROM t GROUP BY 1
)
SELECT run_id, COALESCE(fail_state, 'SUCCESS') AS run_state, failed_task, retries::BIGINT AS retries, started_at,
       CASE WHEN running THEN NULL ELSE ended_at END AS ended_at,
       run_id = (SELECT max(run_id) FROM workflow_runs) AS is_latest
FROM r
