-- Mean departure delay of flown flights per weekday, worst first.
WITH g AS (
    SELECT day_of_week, sum(dep_delay_minutes) AS s, count(dep_delay_minutes) AS n, count(*) AS flight_count
    FROM fact_flights WHERE cancelled = 0 GROUP BY day_of_week
), h AS (
    SELECT *, CASE WHEN n > 0 THEN sign(s) * ((200 * abs(s) + n) // (2 * n)) END AS hh FROM g
)
SELECT day_of_week,
       CASE day_of_week WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
            WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' WHEN 7 THEN 'Sunday'
            ELSE 'Unknown' END AS day_name,
       hh::DOUBLE / 100 AS avg_dep_delay_minutes, flight_count::BIGINT AS flight_count
FROM h ORDER BY hh DESC NULLS LAST, day_of_week ASC NULLS FIRST
