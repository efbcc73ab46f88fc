-- Runs of two or more consecutive same-day flights of one aircraft with late-aircraft delay.
WITH f AS (
    SELECT tail_num, month, day_of_month, crs_dep_time, flight_num, origin_code, dest_code,
           late_aircraft_delay_minutes, COALESCE(late_aircraft_delay_minutes > 0, FALSE) AS flagged
    FROM fact_flights
    WHERE cancelled = 0 AND tail_num IS NOT NULL AND day_of_month IS NOT NULL AND crs_dep_time IS NOT NULL
), s AS (
    SELECT *, row_number() OVER w AS pos,
           sum(CASE WHEN flagged THEN 0 ELSE 1 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
    FROM f
    WINDOW w AS (PARTITION BY tail_num, month, day_of_month
                 ORDER BY crs_dep_time, flight_num, origin_code NULLS FIRST, dest_code NULLS FIRST)
), c AS (
    SELECT tail_num, month, day_of_month, island, count(*) AS chain_length,
           arg_min(flight_num, pos) AS first_flight_num, arg_min(crs_dep_time, pos) AS first_dep_time,
           sum(late_aircraft_delay_minutes) AS total
    FROM s WHERE flagged GROUP BY 1, 2, 3, 4
)
SELECT tail_num, month, day_of_month, first_flight_num, first_dep_time, chain_length::BIGINT AS chain_length,
       total::BIGINT AS total_late_aircraft_minutes
FROM c WHERE chain_length >= 2
