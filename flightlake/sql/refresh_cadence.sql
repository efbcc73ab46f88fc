-- Waiting and computing time if refreshes started at midnight UTC and every so many hours.
WITH r AS (
    SELECT run_id, task_key, arg_max(state, attempt) AS state, min(started_at) AS started_at, max(ended_at) AS ended_at
    FROM workflow_runs GROUP BY 1, 2
), g AS (
    SELECT min(started_at) AS started_at, max(ended_at) AS ended_at FROM r GROUP BY run_id HAVING bool_and(state = 'SUCCESS')
), u AS (SELECT avg((epoch_us(ended_at) - epoch_us(started_at)) / 60000000) AS usual FROM g),
e AS (
    SELECT h, epoch_us(enqueued_time) AS t, (epoch_us(enqueued_time) + h * 3600000000 - 1) // (h * 3600000000) AS run
    FROM flight_events, (SELECT unnest([1, 3, 6, 12, 24]) AS h)
)
SELECT h::INTEGER AS interval_hours, max(run) - min(run) + 1 AS runs, max(run) - min(run) + 1 - count(DISTINCT run) AS idle_runs,
       avg((run * h * 3600000000 - t) / 60000000) AS avg_wait_minutes, max(run * h * 3600000000 - t) / 60000000 AS max_wait_minutes,
       (max(run) - min(run) + 1) * (SELECT usual FROM u) AS compute_minutes
FROM e GROUP BY h
