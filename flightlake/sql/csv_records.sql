-- One text row per CSV record with its file, row number and header-mapped wire fields.
WITH n AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) AS row_num FROM ontime_csv
), c AS (
    SELECT file_name, row_num,
           list_transform(regexp_extract_all(',' || regexp_replace(line_text, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                         THEN replace(x[2:-2], '""', '"') ELSE x END) AS cells
    FROM n
), h AS (SELECT file_name, cells AS header FROM c WHERE row_num = 1)
SELECT c.file_name, c.row_num::BIGINT AS row_num,
       c.cells[list_position(h.header, 'MONTH')] AS "MONTH",
       c.cells[list_position(h.header, 'DAY_OF_MONTH')] AS "DAY_OF_MONTH",
       c.cells[list_position(h.header, 'DAY_OF_WEEK')] AS "DAY_OF_WEEK",
       c.cells[list_position(h.header, 'OP_UNIQUE_CARRIER')] AS "OP_UNIQUE_CARRIER",
       c.cells[list_position(h.header, 'TAIL_NUM')] AS "TAIL_NUM",
       c.cells[list_position(h.header, 'OP_CARRIER_FL_NUM')] AS "OP_CARRIER_FL_NUM",
       c.cells[list_position(h.header, 'ORIGIN_AIRPORT_ID')] AS "ORIGIN_AIRPORT_ID",
       c.cells[list_position(h.header, 'ORIGIN')] AS "ORIGIN",
       c.cells[list_position(h.header, 'ORIGIN_CITY_NAME')] AS "ORIGIN_CITY_NAME",
       c.cells[list_position(h.header, 'DEST_AIRPORT_ID')] AS "DEST_AIRPORT_ID",
       c.cells[list_position(h.header, 'DEST')] AS "DEST",
       c.cells[list_position(h.header, 'DEST_CITY_NAME')] AS "DEST_CITY_NAME",
       c.cells[list_position(h.header, 'CRS_DEP_TIME')] AS "CRS_DEP_TIME",
       c.cells[list_position(h.header, 'DEP_TIME')] AS "DEP_TIME",
       c.cells[list_position(h.header, 'DEP_DELAY_NEW')] AS "DEP_DELAY_NEW",
       c.cells[list_position(h.header, 'DEP_DEL15')] AS "DEP_DEL15",
       c.cells[list_position(h.header, 'DEP_TIME_BLK')] AS "DEP_TIME_BLK",
       c.cells[list_position(h.header, 'CRS_ARR_TIME')] AS "CRS_ARR_TIME",
       c.cells[list_position(h.header, 'ARR_TIME')] AS "ARR_TIME",
       c.cells[list_position(h.header, 'ARR_DELAY_NEW')] AS "ARR_DELAY_NEW",
       c.cells[list_position(h.header, 'ARR_TIME_BLK')] AS "ARR_TIME_BLK",
       c.cells[list_position(h.header, 'CANCELLED')] AS "CANCELLED",
       c.cells[list_position(h.header, 'CANCELLATION_CODE')] AS "CANCELLATION_CODE",
       c.cells[list_position(h.header, 'CRS_ELAPSED_TIME')] AS "CRS_ELAPSED_TIME",
       c.cells[list_position(h.header, 'ACTUAL_ELAPSED_TIME')] AS "ACTUAL_ELAPSED_TIME",
       c.cells[list_position(h.header, 'DISTANCE')] AS "DISTANCE",
       c.cells[list_position(h.header, 'DISTANCE_GROUP')] AS "DISTANCE_GROUP",
       c.cells[list_position(h.header, 'CARRIER_DELAY')] AS "CARRIER_DELAY",
       c.cells[list_position(h.header, 'WEATHER_DELAY')] AS "WEATHER_DELAY",
       c.cells[list_position(h.header, 'NAS_DELAY')] AS "NAS_DELAY",
       c.cells[list_position(h.header, 'SECURITY_DELAY')] AS "SECURITY_DELAY",
       c.cells[list_position(h.header, 'LATE_AIRCRAFT_DELAY')] AS "LATE_AIRCRAFT_DELAY",
       c.cells[list_position(h.header, 'YEAR')] AS "YEAR"
FROM c JOIN h USING (file_name) WHERE c.row_num > 1
