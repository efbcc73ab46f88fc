-- CTE definitions (no leading WITH) that rebuild the Gold fact from the raw
-- tables in DuckDB: parse each log delivery, validate, type by the contract,
-- upsert into the prior Silver (latest enqueue time wins) and project the fact.
-- Queries over Gold are written against fact_flights and prefixed with these.
checked AS (
    SELECT *, CASE WHEN json_valid(event_body) THEN event_body END AS valid_json
    FROM flight_events
),
envelope AS (
    SELECT *, CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS obj,
           COALESCE(json_type(valid_json) = 'OBJECT', FALSE) AS is_object
    FROM checked
),
events_raw AS (
    SELECT
        json_extract_string(obj, '$."MONTH"') AS "MONTH",
        json_extract_string(obj, '$."DAY_OF_MONTH"') AS "DAY_OF_MONTH",
        json_extract_string(obj, '$."DAY_OF_WEEK"') AS "DAY_OF_WEEK",
        json_extract_string(obj, '$."OP_UNIQUE_CARRIER"') AS "OP_UNIQUE_CARRIER",
        json_extract_string(obj, '$."TAIL_NUM"') AS "TAIL_NUM",
        json_extract_string(obj, '$."OP_CARRIER_FL_NUM"') AS "OP_CARRIER_FL_NUM",
        json_extract_string(obj, '$."ORIGIN_AIRPORT_ID"') AS "ORIGIN_AIRPORT_ID",
        json_extract_string(obj, '$."ORIGIN"') AS "ORIGIN",
        json_extract_string(obj, '$."ORIGIN_CITY_NAME"') AS "ORIGIN_CITY_NAME",
        json_extract_string(obj, '$."DEST_AIRPORT_ID"') AS "DEST_AIRPORT_ID",
        json_extract_string(obj, '$."DEST"') AS "DEST",
        json_extract_string(obj, '$."DEST_CITY_NAME"') AS "DEST_CITY_NAME",
        json_extract_string(obj, '$."CRS_DEP_TIME"') AS "CRS_DEP_TIME",
        json_extract_string(obj, '$."DEP_TIME"') AS "DEP_TIME",
        json_extract_string(obj, '$."DEP_DELAY_NEW"') AS "DEP_DELAY_NEW",
        json_extract_string(obj, '$."DEP_DEL15"') AS "DEP_DEL15",
        json_extract_string(obj, '$."DEP_TIME_BLK"') AS "DEP_TIME_BLK",
        json_extract_string(obj, '$."CRS_ARR_TIME"') AS "CRS_ARR_TIME",
        json_extract_string(obj, '$."ARR_TIME"') AS "ARR_TIME",
        json_extract_string(obj, '$."ARR_DELAY_NEW"') AS "ARR_DELAY_NEW",
        json_extract_string(obj, '$."ARR_TIME_BLK"') AS "ARR_TIME_BLK",
        json_extract_string(obj, '$."CANCELLED"') AS "CANCELLED",
        json_extract_string(obj, '$."CANCELLATION_CODE"') AS "CANCELLATION_CODE",
        json_extract_string(obj, '$."CRS_ELAPSED_TIME"') AS "CRS_ELAPSED_TIME",
        json_extract_string(obj, '$."ACTUAL_ELAPSED_TIME"') AS "ACTUAL_ELAPSED_TIME",
        json_extract_string(obj, '$."DISTANCE"') AS "DISTANCE",
        json_extract_string(obj, '$."DISTANCE_GROUP"') AS "DISTANCE_GROUP",
        json_extract_string(obj, '$."CARRIER_DELAY"') AS "CARRIER_DELAY",
        json_extract_string(obj, '$."WEATHER_DELAY"') AS "WEATHER_DELAY",
        json_extract_string(obj, '$."NAS_DELAY"') AS "NAS_DELAY",
        json_extract_string(obj, '$."SECURITY_DELAY"') AS "SECURITY_DELAY",
        json_extract_string(obj, '$."LATE_AIRCRAFT_DELAY"') AS "LATE_AIRCRAFT_DELAY",
        json_extract_string(obj, '$."_row_num"') AS "_row_num",
        event_body AS raw_payload,
        obj AS raw_object,
        NOT is_object AS is_corrupt,
        enqueued_time AS eh_enqueued_time,
        event_offset AS eh_offset,
        partition_id AS eh_partition_id
    FROM envelope
),
bronze_valid AS (
    SELECT * FROM events_raw
    WHERE NOT is_corrupt AND "MONTH" IS NOT NULL AND "ORIGIN" IS NOT NULL AND "DEST" IS NOT NULL
),
typed_valid AS (
    SELECT
        CASE WHEN regexp_full_match(trim("MONTH"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("MONTH"), '^[+-]?[0-9]+') AS INTEGER) END AS month,
        CASE WHEN regexp_full_match(trim("DAY_OF_MONTH"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("DAY_OF_MONTH"), '^[+-]?[0-9]+') AS INTEGER) END AS day_of_month,
        CASE WHEN regexp_full_match(trim("DAY_OF_WEEK"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("DAY_OF_WEEK"), '^[+-]?[0-9]+') AS INTEGER) END AS day_of_week,
        NULLIF(upper(trim("OP_UNIQUE_CARRIER")), '') AS carrier_code,
        NULLIF(trim("TAIL_NUM"), '') AS tail_num,
        CASE WHEN regexp_full_match(trim("OP_CARRIER_FL_NUM"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("OP_CARRIER_FL_NUM"), '^[+-]?[0-9]+') AS INTEGER) END AS flight_num,
        CASE WHEN regexp_full_match(trim("ORIGIN_AIRPORT_ID"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("ORIGIN_AIRPORT_ID"), '^[+-]?[0-9]+') AS INTEGER) END AS origin_airport_id,
        NULLIF(upper(trim("ORIGIN")), '') AS origin_code,
        NULLIF(trim("ORIGIN_CITY_NAME"), '') AS origin_city,
        CASE WHEN regexp_full_match(trim("DEST_AIRPORT_ID"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("DEST_AIRPORT_ID"), '^[+-]?[0-9]+') AS INTEGER) END AS dest_airport_id,
        NULLIF(upper(trim("DEST")), '') AS dest_code,
        NULLIF(trim("DEST_CITY_NAME"), '') AS dest_city,
        CASE WHEN regexp_full_match(trim("CRS_DEP_TIME"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("CRS_DEP_TIME"), '^[+-]?[0-9]+') AS INTEGER) END AS crs_dep_time,
        CASE WHEN regexp_full_match(trim("DEP_TIME"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("DEP_TIME"), '^[+-]?[0-9]+') AS INTEGER) END AS dep_time,
        CASE WHEN regexp_full_match(trim("DEP_DELAY_NEW"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("DEP_DELAY_NEW"), '^[+-]?[0-9]+') AS INTEGER) END AS dep_delay_minutes,
        CASE WHEN regexp_full_match(trim("DEP_DEL15"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("DEP_DEL15"), '^[+-]?[0-9]+') AS INTEGER) END AS dep_delayed_15,
        NULLIF(trim("DEP_TIME_BLK"), '') AS dep_time_block,
        CASE WHEN regexp_full_match(trim("CRS_ARR_TIME"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("CRS_ARR_TIME"), '^[+-]?[0-9]+') AS INTEGER) END AS crs_arr_time,
        CASE WHEN regexp_full_match(trim("ARR_TIME"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("ARR_TIME"), '^[+-]?[0-9]+') AS INTEGER) END AS arr_time,
        CASE WHEN regexp_full_match(trim("ARR_DELAY_NEW"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("ARR_DELAY_NEW"), '^[+-]?[0-9]+') AS INTEGER) END AS arr_delay_minutes,
        NULLIF(trim("ARR_TIME_BLK"), '') AS arr_time_block,
        CASE WHEN regexp_full_match(trim("CANCELLED"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("CANCELLED"), '^[+-]?[0-9]+') AS INTEGER) END AS cancelled,
        NULLIF(trim("CANCELLATION_CODE"), '') AS cancellation_code,
        CASE WHEN regexp_full_match(trim("CRS_ELAPSED_TIME"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("CRS_ELAPSED_TIME"), '^[+-]?[0-9]+') AS INTEGER) END AS crs_elapsed_minutes,
        CASE WHEN regexp_full_match(trim("ACTUAL_ELAPSED_TIME"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("ACTUAL_ELAPSED_TIME"), '^[+-]?[0-9]+') AS INTEGER) END AS actual_elapsed_minutes,
        CASE WHEN regexp_full_match(trim("DISTANCE"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("DISTANCE"), '^[+-]?[0-9]+') AS INTEGER) END AS distance_miles,
        CASE WHEN regexp_full_match(trim("DISTANCE_GROUP"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("DISTANCE_GROUP"), '^[+-]?[0-9]+') AS INTEGER) END AS distance_group,
        CASE WHEN regexp_full_match(trim("CARRIER_DELAY"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("CARRIER_DELAY"), '^[+-]?[0-9]+') AS INTEGER) END AS carrier_delay_minutes,
        CASE WHEN regexp_full_match(trim("WEATHER_DELAY"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("WEATHER_DELAY"), '^[+-]?[0-9]+') AS INTEGER) END AS weather_delay_minutes,
        CASE WHEN regexp_full_match(trim("NAS_DELAY"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("NAS_DELAY"), '^[+-]?[0-9]+') AS INTEGER) END AS nas_delay_minutes,
        CASE WHEN regexp_full_match(trim("SECURITY_DELAY"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("SECURITY_DELAY"), '^[+-]?[0-9]+') AS INTEGER) END AS security_delay_minutes,
        CASE WHEN regexp_full_match(trim("LATE_AIRCRAFT_DELAY"), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(trim("LATE_AIRCRAFT_DELAY"), '^[+-]?[0-9]+') AS INTEGER) END AS late_aircraft_delay_minutes,
        NULLIF(trim("_row_num"), '') AS source_row,
        eh_enqueued_time, eh_offset, eh_partition_id
    FROM bronze_valid
),
accepted AS (
    SELECT * FROM typed_valid
    WHERE month IS NOT NULL AND origin_code IS NOT NULL AND dest_code IS NOT NULL
),
silver_union AS (
    SELECT month, day_of_month, day_of_week, carrier_code, tail_num, flight_num, origin_airport_id, origin_code, origin_city, dest_airport_id, dest_code, dest_city, crs_dep_time, dep_time, dep_delay_minutes, dep_delayed_15, dep_time_block, crs_arr_time, arr_time, arr_delay_minutes, arr_time_block, cancelled, cancellation_code, crs_elapsed_minutes, actual_elapsed_minutes, distance_miles, distance_group, carrier_delay_minutes, weather_delay_minutes, nas_delay_minutes, security_delay_minutes, late_aircraft_delay_minutes, source_row, eh_enqueued_time, eh_offset, eh_partition_id FROM silver_flights
    UNION ALL
    SELECT month, day_of_month, day_of_week, carrier_code, tail_num, flight_num, origin_airport_id, origin_code, origin_city, dest_airport_id, dest_code, dest_city, crs_dep_time, dep_time, dep_delay_minutes, dep_delayed_15, dep_time_block, crs_arr_time, arr_time, arr_delay_minutes, arr_time_block, cancelled, cancellation_code, crs_elapsed_minutes, actual_elapsed_minutes, distance_miles, distance_group, carrier_delay_minutes, weather_delay_minutes, nas_delay_minutes, security_delay_minutes, late_aircraft_delay_minutes, source_row, eh_enqueued_time, eh_offset, eh_partition_id FROM accepted
),
silver_merged AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY month, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time
            ORDER BY eh_enqueued_time DESC, eh_partition_id DESC, eh_offset DESC) AS rn
        FROM silver_union)
    WHERE rn = 1
),
fact_flights AS (
    SELECT month, day_of_month, day_of_week, carrier_code, tail_num, flight_num, origin_code, dest_code, crs_dep_time, dep_time, dep_delay_minutes, dep_delayed_15, dep_time_block, crs_arr_time, arr_time, arr_delay_minutes, arr_time_block, cancelled, cancellation_code, crs_elapsed_minutes, actual_elapsed_minutes, distance_miles, distance_group, carrier_delay_minutes, weather_delay_minutes, nas_delay_minutes, security_delay_minutes, late_aircraft_delay_minutes FROM silver_merged
)
