-- The five daily checks at 2024-04-01 UTC, each with its measured value and verdict.
WITH tasks AS (
    SELECT run_id, task_key, arg_max(state, (attempt, task_run_id)) AS state FROM workflow_runs GROUP BY 1, 2
), latest AS (
    SELECT count(*) FILTER (WHERE state <> 'SUCCESS') AS v FROM tasks WHERE run_id = (SELECT max(run_id) FROM workflow_runs)
), sizes AS (
    SELECT (SELECT count(*) FROM events_raw) AS raw, (SELECT count(*) FROM bronze_valid) AS valid,
           (SELECT count(*) FROM silver_merged) AS silver, (SELECT count(*) FROM silver_flights) AS prior
), bad AS (
    -- raw = valid + quarantine and fact = silver hold by construction
    SELECT (raw = 0)::INTEGER + (silver = 0 OR silver > prior + valid)::INTEGER AS v FROM sizes
), age AS (
    SELECT floor((epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(max(enqueued_time))) / 60000000) AS v FROM flight_events
), held AS (
    SELECT count(*) AS raw, count(*) FILTER (WHERE is_corrupt OR "MONTH" IS NULL OR "ORIGIN" IS NULL OR "DEST" IS NULL) AS bad
    FROM events_raw WHERE (eh_enqueued_time AT TIME ZONE 'UTC')::DATE = DATE '2024-03-31'
), growth AS (SELECT CASE WHEN raw > 0 THEN ((20000 * bad + raw) // (2 * raw))::DOUBLE / 100 END AS v FROM held),
good AS (
    SELECT run_id, task_key, arg_max(started_at, attempt) AS started_at, arg_max(ended_at, attempt) AS ended_at
    FROM workflow_runs WHERE state = 'SUCCESS' GROUP BY 1, 2
), whole AS (SELECT run_id FROM good GROUP BY 1 HAVING count(*) = 3 ORDER BY 1 DESC LIMIT 1),
gap AS (
    SELECT (epoch_us(max(started_at) FILTER (WHERE task_key = 'gold_refresh'))
            - epoch_us(max(ended_at) FILTER (WHERE task_key = 'silver_merge'))) / 1000000 AS v
    FROM good WHERE run_id IN (SELECT run_id FROM whole)
)
SELECT 1 AS check_no, 'latest_run' AS check_name, v::DOUBLE AS value, v = 0 AS ok FROM latest
UNION ALL SELECT 2, 'row_counts', v::DOUBLE, v = 0 FROM bad
UNION ALL SELECT 3, 'bronze_freshness', v::DOUBLE, COALESCE(v <= 1440, FALSE) FROM age
UNION ALL SELECT 4, 'quarantine_growth', v, COALESCE(v <= 1.0, TRUE) FROM growth
UNION ALL SELECT 5, 'gold_after_silver', v, COALESCE(v >= 0, FALSE) FROM gap
