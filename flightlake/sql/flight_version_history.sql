-- Versions of each flight in order of enqueue time; a version that repeats the values before it is left out.
WITH v AS (
SELECT month, day_of_month, day_of_week, carrier_code, tail_num, flight_num, origin_airport_id, origin_code, origin_city, dest_airport_id,
       dest_code, dest_city, crs_dep_time, dep_time, dep_delay_minutes, dep_delayed_15, dep_time_block, crs_arr_time, arr_time,
       arr_delay_minutes, arr_time_block, cancelled, cancellation_code, crs_elapsed_minutes, actual_elapsed_minutes, distance_miles,
       distance_group, carrier_delay_minutes, weather_delay_minutes, nas_delay_minutes, security_delay_minutes, late_aircraft_delay_minutes,
       eh_enqueued_time, eh_partition_id, eh_offset FROM accepted
UNION ALL
SELECT month, day_of_month, day_of_week, carrier_code, tail_num, flight_num, origin_airport_id, origin_code, origin_city, dest_airport_id,
       dest_code, dest_city, crs_dep_time, dep_time, dep_delay_minutes, dep_delayed_15, dep_time_block, crs_arr_time, arr_time,
       arr_delay_minutes, arr_time_block, cancelled, cancellation_code, crs_elapsed_minutes, actual_elapsed_minutes, distance_miles,
       distance_group, carrier_delay_minutes, weather_delay_minutes, nas_delay_minutes, security_delay_minutes, late_aircraft_delay_minutes,
       eh_enqueued_time, eh_partition_id, eh_offset FROM silver_flights
), last_of_time AS (
    SELECT * FROM v QUALIFY row_number() OVER (
        PARTITION BY month, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time, eh_enqueued_time
        ORDER BY eh_partition_id DESC, eh_offset DESC) = 1
), compared AS (
    SELECT *, to_json(struct_pack(month := month, day_of_month := day_of_month, day_of_week := day_of_week, carrier_code := carrier_code, tail_num := tail_num, flight_num := flight_num, origin_airport_id := origin_airport_id, origin_code := origin_code, origin_city := origin_city, dest_airport_id := dest_airport_id, dest_code := dest_code, dest_city := dest_city, crs_dep_time := crs_dep_time, dep_time := dep_time, dep_delay_minutes := dep_delay_minutes, dep_delayed_15 := dep_delayed_15, dep_time_block := dep_time_block, crs_arr_time := crs_arr_time, arr_time := arr_time, arr_delay_minutes := arr_delay_minutes, arr_time_block := arr_time_block, cancelled := cancelled, cancellation_code := cancellation_code, crs_elapsed_minutes := crs_elapsed_minutes, actual_elapsed_minutes := actual_elapsed_minutes, distance_miles := distance_miles, distance_group := distance_group, carrier_delay_minutes := carrier_delay_minutes, weather_delay_minutes := weather_delay_minutes, nas_delay_minutes := nas_delay_minutes, security_delay_minutes := security_delay_minutes, late_aircraft_delay_minutes := late_aircraft_delay_minutes)) AS content
    FROM last_of_time
), changed AS (
    SELECT * FROM compared QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY month, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time ORDER BY eh_enqueued_time)
)
SELECT month, day_of_month, day_of_week, carrier_code, tail_num, flight_num, origin_airport_id, origin_code, origin_city, dest_airport_id,
       dest_code, dest_city, crs_dep_time, dep_time, dep_delay_minutes, dep_delayed_15, dep_time_block, crs_arr_time, arr_time,
       arr_delay_minutes, arr_time_block, cancelled, cancellation_code, crs_elapsed_minutes, actual_elapsed_minutes, distance_miles,
       distance_group, carrier_delay_minutes, weather_delay_minutes, nas_delay_minutes, security_delay_minutes, late_aircraft_delay_minutes,
       row_number() OVER flight AS version_no, eh_enqueued_time AS valid_from,
       lead(eh_enqueued_time) OVER flight AS valid_to, lead(eh_enqueued_time) OVER flight IS NULL AS is_current
FROM changed
WINDOW flight AS (PARTITION BY month, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time ORDER BY eh_enqueued_time)
