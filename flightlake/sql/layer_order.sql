-- Per run with a successful attempt of every task, whether each layer started after the previous ended.
WITH s AS (
    SELECT run_id, task_key, arg_max(started_at, attempt) AS started_at, arg_max(ended_at, attempt) AS ended_at
    FROM workflow_runs WHERE state = 'SUCCESS' GROUP BY 1, 2
), w AS (
    SELECT run_id,
           max(ended_at) FILTER (WHERE task_key = 'bronze_ingest') AS bronze_ended_at,
           max(started_at) FILTER (WHERE task_key = 'silver_merge') AS silver_started_at,
           max(ended_at) FILTER (WHERE task_key = 'silver_merge') AS silver_ended_at,
           max(started_at) FILTER (WHERE task_key = 'gold_refresh') AS gold_started_at,
           count(DISTINCT task_key) FILTER (WHERE task_key IN ('bronze_ingest', 'silver_merge', 'gold_refresh')) AS tasks
    FROM s GROUP BY 1
)
SELECT run_id, bronze_ended_at, silver_started_at, silver_ended_at, gold_started_at,
       COALESCE(bronze_ended_at <= silver_started_at AND silver_ended_at <= gold_started_at, FALSE) AS ok
FROM w WHERE tasks = 3
