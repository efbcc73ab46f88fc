-- Additive, missing and retyped fields against the contract, with shares of object deliveries.
WITH o AS (SELECT * FROM events_raw WHERE raw_object IS NOT NULL),
tot AS (SELECT count(*) AS total FROM o),
k AS (SELECT unnest(json_keys(raw_object)) AS field FROM o),
has AS (SELECT field, count(*) AS n FROM k GROUP BY field),
additive AS (SELECT field, 'additive' AS kind, n AS rows FROM has WHERE field NOT IN (SELECT wire_field FROM contract_fields)),
missing AS (
    SELECT c.wire_field AS field, 'missing' AS kind, tot.total - COALESCE(h.n, 0) AS rows
    FROM contract_fields c CROSS JOIN tot LEFT JOIN has h ON h.field = c.wire_field
),
vals AS (
    SELECT c.wire_field AS field, json_extract_string(o.raw_object, '$."' || c.wire_field || '"') AS v
    FROM o CROSS JOIN contract_fields c WHERE c.data_type = 'int'
),
retyped AS (
    SELECT field, 'retyped' AS kind, count(*) AS rows FROM vals
    WHERE v IS NOT NULL AND v <> '' AND NOT regexp_full_match(trim(v), '[+-]?[0-9]+(\.0+)?')
       OR (v IS NOT NULL AND regexp_full_match(trim(v), '[+-]?[0-9]+(\.0+)?')
           AND TRY_CAST(regexp_extract(trim(v), '^[+-]?[0-9]+') AS INTEGER) IS NULL)
    GROUP BY field
),
u AS (SELECT * FROM additive UNION ALL SELECT * FROM missing UNION ALL SELECT * FROM retyped)
SELECT field, kind, rows::BIGINT AS rows, rows / total AS share, kind IN ('missing', 'retyped') AS breaking
FROM u CROSS JOIN tot WHERE rows > 0
