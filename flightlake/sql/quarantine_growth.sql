-- Daily quarantine rate of deliveries with the previous day's rate; flags above 1 percent.
WITH d AS (
    SELECT (eh_enqueued_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS raw,
           count(*) FILTER (WHERE is_corrupt OR "MONTH" IS NULL OR "ORIGIN" IS NULL OR "DEST" IS NULL) AS quarantined
    FROM events_raw GROUP BY 1
), h AS (SELECT *, (200 * 100 * quarantined + raw) // (2 * raw) AS hh FROM d)
SELECT day, raw::BIGINT AS raw, quarantined::BIGINT AS quarantined, hh::DOUBLE / 100 AS rate_pct,
       (lag(hh) OVER (ORDER BY day))::DOUBLE / 100 AS prev_rate_pct, hh::DOUBLE / 100 > 1.0 AS flagged
FROM h
