-- Per flight key delivered at least twice: deliveries, distinct versions, enqueue span.
WITH v AS (
    SELECT month, day_of_month, day_of_week, carrier_code, tail_num, flight_num, origin_airport_id, origin_code,
           origin_city, dest_airport_id, dest_code, dest_city, crs_dep_time, dep_time, dep_delay_minutes,
           dep_delayed_15, dep_time_block, crs_arr_time, arr_time, arr_delay_minutes, arr_time_block, cancelled,
           cancellation_code, crs_elapsed_minutes, actual_elapsed_minutes, distance_miles, distance_group,
           carrier_delay_minutes, weather_delay_minutes, nas_delay_minutes, security_delay_minutes,
           late_aircraft_delay_minutes,
           count(*) AS n, min(eh_enqueued_time) AS t0, max(eh_enqueued_time) AS t1
    FROM accepted GROUP BY ALL
)
SELECT month, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time,
       sum(n)::BIGINT AS deliveries, count(*)::BIGINT AS versions, min(t0) AS first_enqueued, max(t1) AS last_enqueued
FROM v GROUP BY ALL HAVING sum(n) >= 2
