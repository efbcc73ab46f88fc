-- The worst per-field breaking share (missing plus retyped) against a limit of zero.
WITH o AS (SELECT * FROM events_raw WHERE raw_object IS NOT NULL),
tot AS (SELECT count(*) AS total FROM o),
k AS (SELECT unnest(json_keys(raw_object)) AS field FROM o),
has AS (SELECT field, count(*) AS n FROM k GROUP BY field),
missing AS (
    SELECT c.wire_field AS field, (tot.total - COALESCE(h.n, 0)) / tot.total AS share
    FROM contract_fields c CROSS JOIN tot LEFT JOIN has h ON h.field = c.wire_field
    WHERE tot.total - COALESCE(h.n, 0) > 0
),
vals AS (
    SELECT c.wire_field AS field, json_extract_string(o.raw_object, '$."' || c.wire_field || '"') AS v
    FROM o CROSS JOIN contract_fields c WHERE c.data_type = 'int'
),
retyped AS (
    SELECT field, count(*) / any_value(total) AS share FROM vals CROSS JOIN tot
    WHERE v IS NOT NULL AND v <> '' AND NOT regexp_full_match(trim(v), '[+-]?[0-9]+(\.0+)?')
       OR (v IS NOT NULL AND regexp_full_match(trim(v), '[+-]?[0-9]+(\.0+)?')
           AND TRY_CAST(regexp_extract(trim(v), '^[+-]?[0-9]+') AS INTEGER) IS NULL)
    GROUP BY field
),
per AS (
    SELECT u.field, sum(u.share) AS s, any_value(c.ordinal) AS ordinal
    FROM (SELECT * FROM missing UNION ALL SELECT * FROM retyped) u JOIN contract_fields c ON c.wire_field = u.field
    GROUP BY u.field
),
w AS (SELECT * FROM per ORDER BY s DESC, ordinal ASC LIMIT 1)
SELECT COALESCE((SELECT s FROM w), 0.0) AS max_breaking_share, (SELECT field FROM w) AS worst_field,
       COALESCE((SELECT s FROM w), 0.0) <= 0.0 AS passed
