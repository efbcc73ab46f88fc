-- Flights, flown flights and airborne minutes per tail number and day.
SELECT tail_num, month, day_of_month, count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE cancelled = 0)::BIGINT AS flown,
       sum(actual_elapsed_minutes) FILTER (WHERE cancelled = 0)::BIGINT AS elapsed_minutes
FROM fact_flights WHERE tail_num IS NOT NULL AND day_of_month IS NOT NULL
GROUP BY 1, 2, 3
