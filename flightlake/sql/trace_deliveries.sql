-- What became of each delivery, and the Silver row of its flight.
SELECT r.eh_partition_id, r.eh_offset,
       CASE WHEN v.eh_offset IS NULL THEN 'quarantined' WHEN d.eh_offset IS NULL THEN 'rejected'
            WHEN s.eh_partition_id = d.eh_partition_id AND s.eh_offset = d.eh_offset AND s.eh_enqueued_time = d.eh_enqueued_time THEN 'current'
            WHEN d.day_of_week IS NOT DISTINCT FROM s.day_of_week AND d.tail_num IS NOT DISTINCT FROM s.tail_num AND d.origin_airport_id IS NOT DISTINCT FROM
                 s.origin_airport_id AND d.origin_city IS NOT DISTINCT FROM s.origin_city AND d.dest_airport_id IS NOT DISTINCT FROM s.dest_airport_id
                 AND d.dest_city IS NOT DISTINCT FROM s.dest_city AND d.dep_time IS NOT DISTINCT FROM s.dep_time AND d.dep_delay_minutes IS NOT
                 DISTINCT FROM s.dep_delay_minutes AND d.dep_delayed_15 IS NOT DISTINCT FROM s.dep_delayed_15 AND d.dep_time_block IS NOT DISTINCT
                 FROM s.dep_time_block AND d.crs_arr_time IS NOT DISTINCT FROM s.crs_arr_time AND d.arr_time IS NOT DISTINCT FROM s.arr_time AND
                 d.arr_delay_minutes IS NOT DISTINCT FROM s.arr_delay_minutes AND d.arr_time_block IS NOT DISTINCT FROM s.arr_time_block AND
                 d.cancelled IS NOT DISTINCT FROM s.cancelled AND d.cancellation_code IS NOT DISTINCT FROM s.cancellation_code AND
                 d.crs_elapsed_minutes IS NOT DISTINCT FROM s.crs_elapsed_minutes AND d.actual_elapsed_minutes IS NOT DISTINCT FROM
                 s.actual_elapsed_minutes AND d.distance_miles IS NOT DISTINCT FROM s.distance_miles AND d.distance_group IS NOT DISTINCT FROM
                 s.distance_group AND d.carrier_delay_minutes IS NOT DISTINCT FROM s.carrier_delay_minutes AND d.weather_delay_minutes IS NOT DISTINCT
                 FROM s.weather_delay_minutes AND d.nas_delay_minutes IS NOT DISTINCT FROM s.nas_delay_minutes AND d.security_delay_minutes IS NOT
                 DISTINCT FROM s.security_delay_minutes AND d.late_aircraft_delay_minutes IS NOT DISTINCT FROM s.late_aircraft_delay_minutes
            THEN 'repeated' ELSE 'superseded' END AS fate,
       s.eh_partition_id AS silver_partition_id, s.eh_offset AS silver_offset
FROM events_raw r
LEFT JOIN bronze_valid v ON v.eh_partition_id = r.eh_partition_id AND v.eh_offset = r.eh_offset
LEFT JOIN accepted d ON d.eh_partition_id = r.eh_partition_id AND d.eh_offset = r.eh_offset
LEFT JOIN silver_merged s ON d.eh_offset IS NOT NULL AND d.month IS NOT DISTINCT FROM s.month AND d.day_of_month IS NOT DISTINCT FROM s.day_of_month AND d.carrier_code IS NOT DISTINCT FROM s.carrier_code AND d.flight_num IS NOT DISTINCT FROM s.flight_num AND d.origin_code IS NOT DISTINCT FROM s.origin_code AND d.dest_code IS NOT DISTINCT FROM s.dest_code AND d.crs_dep_time IS NOT DISTINCT FROM s.crs_dep_time
