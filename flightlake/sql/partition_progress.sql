-- Consumer progress per log partition.
SELECT partition_id, count(*)::BIGINT AS deliveries, min(event_offset) AS min_offset, max(event_offset) AS max_offset,
       (max(event_offset) - min(event_offset) + 1 - count(*))::BIGINT AS missing_offsets,
       max(enqueued_time) AS latest_enqueued
FROM flight_events GROUP BY partition_id
