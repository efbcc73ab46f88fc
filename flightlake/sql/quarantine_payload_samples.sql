-- Distinct quarantined payloads per day and reason, with the place of the first delivery.
WITH q AS (
    SELECT *, json_keys(raw_object) AS k, (eh_enqueued_time AT TIME ZONE 'UTC')::DATE AS day FROM events_raw
    WHERE is_corrupt OR "MONTH" IS NULL OR "ORIGIN" IS NULL OR "DEST" IS NULL
), c AS (
    SELECT *, CASE WHEN is_corrupt THEN 'parse_failure'
                   WHEN NOT list_contains(k, 'MONTH') OR NOT list_contains(k, 'ORIGIN') OR NOT list_contains(k, 'DEST')
                   THEN 'contract_drift' ELSE 'missing_required_field' END AS reason_code
    FROM q
), n AS (
    SELECT *, count(*) OVER (PARTITION BY day, reason_code, raw_payload) AS deliveries,
           row_number() OVER (PARTITION BY day, reason_code, raw_payload ORDER BY eh_enqueued_time, eh_partition_id, eh_offset) AS place
    FROM c
)
SELECT day, reason_code, raw_payload AS payload, deliveries, eh_partition_id, eh_offset FROM n WHERE place = 1
