-- Flown flights whose delay is among the route's top three distinct delays.
WITH r AS (
    SELECT origin_code || '-' || dest_code AS route, day_of_month, flight_num, dep_delay_minutes,
           dense_rank() OVER (PARTITION BY origin_code || '-' || dest_code ORDER BY dep_delay_minutes DESC) AS delay_rank
    FROM fact_flights WHERE cancelled = 0 AND dep_delay_minutes IS NOT NULL
)
SELECT route, day_of_month, flight_num, dep_delay_minutes, delay_rank::INTEGER AS delay_rank
FROM r WHERE delay_rank <= 3 ORDER BY route, delay_rank
