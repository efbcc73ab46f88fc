-- Quarantined deliveries split into malformed payloads and missing required fields.
WITH q AS (
    SELECT CASE WHEN is_corrupt THEN 'malformed_payload' ELSE 'missing_required_field' END AS cause, raw_payload
    FROM events_raw WHERE is_corrupt OR "MONTH" IS NULL OR "ORIGIN" IS NULL OR "DEST" IS NULL
)
SELECT cause, count(*)::BIGINT AS rows,
       (count(DISTINCT raw_payload) + max(CASE WHEN raw_payload IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_payloads
FROM q GROUP BY cause
