-- Series of failed runs with their first failure and the run that recovered.
WITH t AS (
    SELECT run_id, task_key, arg_max({'state': state, 'error': error_message}, (attempt, task_run_id)) AS final
    FROM workflow_runs GROUP BY 1, 2
), f AS (
    SELECT run_id, task_key, final, row_number() OVER (PARTITION BY run_id ORDER BY CASE task_key
               WHEN 'bronze_ingest' THEN 1 WHEN 'silver_merge' THEN 2 WHEN 'gold_refresh' THEN 3 ELSE 4 END) AS place
    FROM t WHERE final.state <> 'SUCCESS'
), r AS (
    SELECT w.run_id, min(w.started_at) AS started_at, max(w.ended_at) AS ended_at, any_value(f.task_key) AS task, any_value(f.final) AS final
    FROM workflow_runs w LEFT JOIN f ON f.run_id = w.run_id AND f.place = 1 GROUP BY 1
), n AS (SELECT *, task IS NOT NULL AS failed, lag(task IS NOT NULL, 1, FALSE) OVER (ORDER BY run_id) AS failed_before FROM r),
first AS (SELECT *, (SELECT min(run_id) FROM n s WHERE NOT s.failed AND s.run_id > n.run_id) AS next_good FROM n WHERE failed AND NOT failed_before)
SELECT first.run_id AS first_run_id,
       (SELECT count(*) FROM n WHERE n.run_id >= first.run_id AND (next_good IS NULL OR n.run_id < next_good)) AS failed_runs,
       first.task AS failed_task, first.final.state AS state, first.final.error AS error_message, first.started_at,
       next_good AS recovered_run_id, g.ended_at AS recovered_at,
       (epoch_us(g.ended_at) - epoch_us(first.started_at)) / 60000000 AS minutes_to_recover
FROM first LEFT JOIN r g ON g.run_id = next_good
