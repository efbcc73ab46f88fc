-- Top-level keys of object bodies: deliveries carrying each, first and last seen.
WITH k AS (SELECT unnest(json_keys(raw_object)) AS field, eh_enqueued_time FROM events_raw WHERE raw_object IS NOT NULL)
SELECT field, count(*)::BIGINT AS rows, min(eh_enqueued_time) AS first_seen, max(eh_enqueued_time) AS last_seen
FROM k GROUP BY field
