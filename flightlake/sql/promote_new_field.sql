-- Silver keys with the typed YEAR of their winning delivery (NULL for prior Silver rows).
SELECT s.month, s.day_of_month, s.carrier_code, s.flight_num, s.origin_code, s.dest_code, s.crs_dep_time,
       CASE WHEN regexp_full_match(trim(y), '[+-]?[0-9]+(\.0+)?')
            THEN TRY_CAST(regexp_extract(trim(y), '^[+-]?[0-9]+') AS INTEGER) END AS year
FROM silver_merged s
LEFT JOIN (SELECT eh_partition_id, eh_offset, json_extract_string(raw_object, '$."YEAR"') AS y FROM events_raw) r
  ON r.eh_partition_id = s.eh_partition_id AND r.eh_offset = s.eh_offset
