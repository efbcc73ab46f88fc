-- Consecutive same-day flights of one aircraft where the next origin is not the last destination.
WITH s AS (
    SELECT tail_num, month, day_of_month, flight_num, dest_code,
           lead(flight_num) OVER w AS next_flight_num, lead(origin_code) OVER w AS next_origin_code
    FROM fact_flights
    WHERE cancelled = 0 AND tail_num IS NOT NULL AND day_of_month IS NOT NULL AND crs_dep_time IS NOT NULL
    WINDOW w AS (PARTITION BY tail_num, month, day_of_month
                 ORDER BY crs_dep_time, flight_num, origin_code NULLS FIRST, dest_code NULLS FIRST)
)
SELECT tail_num, month, day_of_month, flight_num AS prev_flight_num, dest_code AS prev_dest_code,
       next_flight_num, next_origin_code
FROM s WHERE next_origin_code IS NOT NULL AND next_origin_code IS DISTINCT FROM dest_code
