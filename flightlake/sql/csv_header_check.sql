-- Each CSV file's header against the 32 contract flight fields, and its record count.
WITH h AS (
    SELECT file_name,
           list_transform(regexp_extract_all(',' || regexp_replace(line_text, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                         THEN replace(x[2:-2], '""', '"') ELSE x END) AS hdr
    FROM ontime_csv WHERE byte_offset = 0
), n AS (SELECT file_name, count(*) FILTER (WHERE byte_offset <> 0) AS records FROM ontime_csv GROUP BY 1),
w AS (SELECT ['MONTH', 'DAY_OF_MONTH', 'DAY_OF_WEEK', 'OP_UNIQUE_CARRIER', 'TAIL_NUM', 'OP_CARRIER_FL_NUM', 'ORIGIN_AIRPORT_ID', 'ORIGIN', 'ORIGIN_CITY_NAME', 'DEST_AIRPORT_ID', 'DEST', 'DEST_CITY_NAME', 'CRS_DEP_TIME', 'DEP_TIME', 'DEP_DELAY_NEW', 'DEP_DEL15', 'DEP_TIME_BLK', 'CRS_ARR_TIME', 'ARR_TIME', 'ARR_DELAY_NEW', 'ARR_TIME_BLK', 'CANCELLED', 'CANCELLATION_CODE', 'CRS_ELAPSED_TIME', 'ACTUAL_ELAPSED_TIME', 'DISTANCE', 'DISTANCE_GROUP', 'CARRIER_DELAY', 'WEATHER_DELAY', 'NAS_DELAY', 'SECURITY_DELAY', 'LATE_AIRCRAFT_DELAY'] AS wanted)
SELECT h.file_name,
       list_filter(w.wanted, lambda x: NOT list_contains(h.hdr, x)) AS missing_fields,
       list_filter(h.hdr, lambda x: NOT list_contains(w.wanted, x)) AS extra_fields,
       list_filter(h.hdr, lambda x: list_contains(w.wanted, x)) <> list_filter(w.wanted, lambda x: list_contains(h.hdr, x)) AS reordered,
       n.records::BIGINT AS records
FROM h JOIN n USING (file_name) CROSS JOIN w
