-- Distinct raw values of int contract fields that fail typing, with delivery counts.
WITH vals AS (
    SELECT c.wire_field, json_extract_string(r.raw_object, '$."' || c.wire_field || '"') AS bad_value
    FROM events_raw r CROSS JOIN contract_fields c
    WHERE c.data_type = 'int' AND NOT r.is_corrupt
)
SELECT wire_field, bad_value, count(*)::BIGINT AS rows FROM vals
WHERE bad_value IS NOT NULL AND bad_value <> ''
  AND (NOT regexp_full_match(trim(bad_value), '[+-]?[0-9]+(\.0+)?')
       OR TRY_CAST(regexp_extract(trim(bad_value), '^[+-]?[0-9]+') AS INTEGER) IS NULL)
GROUP BY 1, 2
