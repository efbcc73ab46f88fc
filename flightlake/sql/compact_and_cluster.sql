-- Compaction keeps exactly the input rows.
SELECT partition_id, event_offset, enqueued_time, event_key, event_body FROM flight_events
