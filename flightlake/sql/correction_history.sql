-- Flights whose winning version differs from their earliest version, and which columns changed.
WITH v AS (
    SELECT month, day_of_month, day_of_week, carrier_code, tail_num, flight_num, origin_airport_id, origin_code, origin_city, dest_airport_id, dest_code, dest_city, crs_dep_time, dep_time, dep_delay_minutes, dep_delayed_15, dep_time_block, crs_arr_time, arr_time, arr_delay_minutes, arr_time_block, cancelled, cancellation_code, crs_elapsed_minutes, actual_elapsed_minutes, distance_miles, distance_group, carrier_delay_minutes, weather_delay_minutes, nas_delay_minutes, security_delay_minutes, late_aircraft_delay_minutes, min(eh_enqueued_time) AS t0, max(eh_enqueued_time) AS t1
    FROM (SELECT month, day_of_month, day_of_week, carrier_code, tail_num, flight_num, origin_airport_id, origin_code, origin_city, dest_airport_id, dest_code, dest_city, crs_dep_time, dep_time, dep_delay_minutes, dep_delayed_15, dep_time_block, crs_arr_time, arr_time, arr_delay_minutes, arr_time_block, cancelled, cancellation_code, crs_elapsed_minutes, actual_elapsed_minutes, distance_miles, distance_group, carrier_delay_minutes, weather_delay_minutes, nas_delay_minutes, security_delay_minutes, late_aircraft_delay_minutes, eh_enqueued_time FROM accepted
          UNION ALL SELECT month, day_of_month, day_of_week, carrier_code, tail_num, flight_num, origin_airport_id, origin_code, origin_city, dest_airport_id, dest_code, dest_city, crs_dep_time, dep_time, dep_delay_minutes, dep_delayed_15, dep_time_block, crs_arr_time, arr_time, arr_delay_minutes, arr_time_block, cancelled, cancellation_code, crs_elapsed_minutes, actual_elapsed_minutes, distance_miles, distance_group, carrier_delay_minutes, weather_delay_minutes, nas_delay_minutes, security_delay_minutes, late_aircraft_delay_minutes, eh_enqueued_time FROM silver_flights)
    GROUP BY ALL
), m AS (
    SELECT *, min(t0) OVER k AS mn, max(t1) OVER k AS mx FROM v WINDOW k AS (PARTITION BY month, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time)
), p AS (
    SELECT month, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time,
           count(*) FILTER (WHERE t0 = mn) AS nf, count(*) FILTER (WHERE t1 = mx) AS nl,
           any_value(struct_pack(month := month, day_of_month := day_of_month, day_of_week := day_of_week, carrier_code := carrier_code, tail_num := tail_num, flight_num := flight_num, origin_airport_id := origin_airport_id, origin_code := origin_code, origin_city := origin_city, dest_airport_id := dest_airport_id, dest_code := dest_code, dest_city := dest_city, crs_dep_time := crs_dep_time, dep_time := dep_time, dep_delay_minutes := dep_delay_minutes, dep_delayed_15 := dep_delayed_15, dep_time_block := dep_time_block, crs_arr_time := crs_arr_time, arr_time := arr_time, arr_delay_minutes := arr_delay_minutes, arr_time_block := arr_time_block, cancelled := cancelled, cancellation_code := cancellation_code, crs_elapsed_minutes := crs_elapsed_minutes, actual_elapsed_minutes := actual_elapsed_minutes, distance_miles := distance_miles, distance_group := distance_group, carrier_delay_minutes := carrier_delay_minutes, weather_delay_minutes := weather_delay_minutes, nas_delay_minutes := nas_delay_minutes, security_delay_minutes := security_delay_minutes, late_aircraft_delay_minutes := late_aircraft_delay_minutes)) FILTER (WHERE t0 = mn) AS f,
           any_value(struct_pack(month := month, day_of_month := day_of_month, day_of_week := day_of_week, carrier_code := carrier_code, tail_num := tail_num, flight_num := flight_num, origin_airport_id := origin_airport_id, origin_code := origin_code, origin_city := origin_city, dest_airport_id := dest_airport_id, dest_code := dest_code, dest_city := dest_city, crs_dep_time := crs_dep_time, dep_time := dep_time, dep_delay_minutes := dep_delay_minutes, dep_delayed_15 := dep_delayed_15, dep_time_block := dep_time_block, crs_arr_time := crs_arr_time, arr_time := arr_time, arr_delay_minutes := arr_delay_minutes, arr_time_block := arr_time_block, cancelled := cancelled, cancellation_code := cancellation_code, crs_elapsed_minutes := crs_elapsed_minutes, actual_elapsed_minutes := actual_elapsed_minutes, distance_miles := distance_miles, distance_group := distance_group, carrier_delay_minutes := carrier_delay_minutes, weather_delay_minutes := weather_delay_minutes, nas_delay_minutes := nas_delay_minutes, security_delay_minutes := security_delay_minutes, late_aircraft_delay_minutes := late_aircraft_delay_minutes)) FILTER (WHERE t1 = mx) AS l
    FROM m GROUP BY ALL
), c AS (
    SELECT *, list_filter([CASE WHEN (f).month IS DISTINCT FROM (l).month THEN 'month' END,
                CASE WHEN (f).day_of_month IS DISTINCT FROM (l).day_of_month THEN 'day_of_month' END,
                CASE WHEN (f).day_of_week IS DISTINCT FROM (l).day_of_week THEN 'day_of_week' END,
                CASE WHEN (f).carrier_code IS DISTINCT FROM (l).carrier_code THEN 'carrier_code' END,
                CASE WHEN (f).tail_num IS DISTINCT FROM (l).tail_num THEN 'tail_num' END,
                CASE WHEN (f).flight_num IS DISTINCT FROM (l).flight_num THEN 'flight_num' END,
                CASE WHEN (f).origin_airport_id IS DISTINCT FROM (l).origin_airport_id THEN 'origin_airport_id' END,
                CASE WHEN (f).origin_code IS DISTINCT FROM (l).origin_code THEN 'origin_code' END,
                CASE WHEN (f).origin_city IS DISTINCT FROM (l).origin_city THEN 'origin_city' END,
                CASE WHEN (f).dest_airport_id IS DISTINCT FROM (l).dest_airport_id THEN 'dest_airport_id' END,
                CASE WHEN (f).dest_code IS DISTINCT FROM (l).dest_code THEN 'dest_code' END,
                CASE WHEN (f).dest_city IS DISTINCT FROM (l).dest_city THEN 'dest_city' END,
                CASE WHEN (f).crs_dep_time IS DISTINCT FROM (l).crs_dep_time THEN 'crs_dep_time' END,
                CASE WHEN (f).dep_time IS DISTINCT FROM (l).dep_time THEN 'dep_time' END,
                CASE WHEN (f).dep_delay_minutes IS DISTINCT FROM (l).dep_delay_minutes THEN 'dep_delay_minutes' END,
                CASE WHEN (f).dep_delayed_15 IS DISTINCT FROM (l).dep_delayed_15 THEN 'dep_delayed_15' END,
                CASE WHEN (f).dep_time_block IS DISTINCT FROM (l).dep_time_block THEN 'dep_time_block' END,
                CASE WHEN (f).crs_arr_time IS DISTINCT FROM (l).crs_arr_time THEN 'crs_arr_time' END,
                CASE WHEN (f).arr_time IS DISTINCT FROM (l).arr_time THEN 'arr_time' END,
                CASE WHEN (f).arr_delay_minutes IS DISTINCT FROM (l).arr_delay_minutes THEN 'arr_delay_minutes' END,
                CASE WHEN (f).arr_time_block IS DISTINCT FROM (l).arr_time_block THEN 'arr_time_block' END,
                CASE WHEN (f).cancelled IS DISTINCT FROM (l).cancelled THEN 'cancelled' END,
                CASE WHEN (f).cancellation_code IS DISTINCT FROM (l).cancellation_code THEN 'cancellation_code' END,
                CASE WHEN (f).crs_elapsed_minutes IS DISTINCT FROM (l).crs_elapsed_minutes THEN 'crs_elapsed_minutes' END,
                CASE WHEN (f).actual_elapsed_minutes IS DISTINCT FROM (l).actual_elapsed_minutes THEN 'actual_elapsed_minutes' END,
                CASE WHEN (f).distance_miles IS DISTINCT FROM (l).distance_miles THEN 'distance_miles' END,
                CASE WHEN (f).distance_group IS DISTINCT FROM (l).distance_group THEN 'distance_group' END,
                CASE WHEN (f).carrier_delay_minutes IS DISTINCT FROM (l).carrier_delay_minutes THEN 'carrier_delay_minutes' END,
                CASE WHEN (f).weather_delay_minutes IS DISTINCT FROM (l).weather_delay_minutes THEN 'weather_delay_minutes' END,
                CASE WHEN (f).nas_delay_minutes IS DISTINCT FROM (l).nas_delay_minutes THEN 'nas_delay_minutes' END,
                CASE WHEN (f).security_delay_minutes IS DISTINCT FROM (l).security_delay_minutes THEN 'security_delay_minutes' END,
                CASE WHEN (f).late_aircraft_delay_minutes IS DISTINCT FROM (l).late_aircraft_delay_minutes THEN 'late_aircraft_delay_minutes' END], lambda x: x IS NOT NULL) AS changed_columns
    FROM p WHERE nf = 1 AND nl = 1
)
SELECT month, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time, changed_columns,
       (f).dep_delay_minutes AS first_dep_delay_minutes, (l).dep_delay_minutes AS final_dep_delay_minutes,
       (f).cancelled AS first_cancelled, (l).cancelled AS final_cancelled
FROM c WHERE len(changed_columns) > 0
