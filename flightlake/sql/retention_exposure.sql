-- Wait of deliveries for the next successful ingest, per UTC day of enqueue time.
WITH i AS (
    SELECT DISTINCT started_at FROM workflow_runs
    WHERE task_key = 'bronze_ingest' AND state = 'SUCCESS' AND started_at IS NOT NULL
), w AS (
    SELECT (e.enqueued_time AT TIME ZONE 'UTC')::DATE AS day, epoch_us(i.started_at) - epoch_us(e.enqueued_time) AS wait
    FROM flight_events e ASOF LEFT JOIN i ON i.started_at >= e.enqueued_time
)
SELECT day, count(*) AS deliveries, count(*) FILTER (WHERE wait IS NULL) AS not_picked_up,
       count(*) FILTER (WHERE wait > 86400000000) AS expired, avg(wait / 60000000) AS avg_wait_minutes, max(wait) / 60000000 AS max_wait_minutes
FROM w GROUP BY day
