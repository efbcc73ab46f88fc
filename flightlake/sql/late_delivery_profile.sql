-- Deliveries per flight month and lag bucket between scheduled departure and enqueue time.
WITH a AS (
    SELECT month, eh_enqueued_time,
           CASE WHEN crs_dep_time >= 0 AND crs_dep_time // 100 <= 23 AND crs_dep_time % 100 <= 59
                     AND month BETWEEN 1 AND 12 AND day_of_month > 0
                THEN try_strptime(printf('%04d-%02d-%02d', 2024, month, day_of_month), '%Y-%m-%d')
                     + to_minutes((crs_dep_time // 100) * 60 + crs_dep_time % 100) END AS sched
    FROM accepted
), b AS (
    SELECT month,
           CASE WHEN sched IS NULL THEN 'unknown'
                WHEN epoch_us(eh_enqueued_time) - epoch_us(sched) < 6 * 3600000000 THEN 'under_6h'
                WHEN epoch_us(eh_enqueued_time) - epoch_us(sched) < 24 * 3600000000 THEN '6h_to_24h'
                WHEN epoch_us(eh_enqueued_time) - epoch_us(sched) < 7 * 24 * 3600000000 THEN '1d_to_7d'
                ELSE 'over_7d' END AS lag_bucket
    FROM a
), g AS (SELECT month, lag_bucket, count(*) AS deliveries FROM b GROUP BY 1, 2),
t AS (SELECT *, sum(deliveries) OVER (PARTITION BY month) AS mt FROM g)
SELECT month, lag_bucket, deliveries::BIGINT AS deliveries,
       ((200 * 100 * deliveries + mt) // (2 * mt))::DOUBLE / 100 AS share_pct
FROM t
