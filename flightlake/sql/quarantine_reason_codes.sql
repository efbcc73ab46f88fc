-- A granular reason for each quarantined delivery.
WITH q AS (
    SELECT *, json_keys(raw_object) AS k FROM events_raw
    WHERE is_corrupt OR "MONTH" IS NULL OR "ORIGIN" IS NULL OR "DEST" IS NULL
)
SELECT eh_partition_id, eh_offset,
       CASE WHEN is_corrupt THEN 'parse_failure'
            WHEN NOT list_contains(k, 'MONTH') OR NOT list_contains(k, 'ORIGIN') OR NOT list_contains(k, 'DEST')
            THEN 'contract_drift' ELSE 'missing_required_field' END AS reason_code,
       CASE WHEN is_corrupt THEN []::VARCHAR[]
            ELSE list_filter(['MONTH', 'ORIGIN', 'DEST'],
                             lambda x: (x = 'MONTH' AND "MONTH" IS NULL) OR (x = 'ORIGIN' AND "ORIGIN" IS NULL)
                                  OR (x = 'DEST' AND "DEST" IS NULL)) END AS missing_fields
FROM q
