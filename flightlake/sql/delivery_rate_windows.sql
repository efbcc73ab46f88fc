-- Deliveries and body bytes per log partition in tumbling UTC-hour windows of enqueue time.
SELECT date_trunc('hour', enqueued_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, partition_id,
       count(*)::BIGINT AS deliveries, sum(COALESCE(octet_length(encode(event_body)), 0))::BIGINT AS body_bytes
FROM flight_events GROUP BY 1, 2
