-- Task attempts that ran longer than ten minutes (still running ones measured at 2024-04-01 UTC).
WITH m AS (
    SELECT task_run_id, run_id, task_key, state,
           (epoch_us(COALESCE(ended_at, TIMESTAMPTZ '2024-04-01 00:00:00+00')) - epoch_us(started_at)) / 60000000.0 AS minutes
    FROM workflow_runs WHERE started_at IS NOT NULL
)
SELECT * FROM m WHERE minutes > 10
