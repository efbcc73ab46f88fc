-- Change in a route's rounded daily mean delay against the previous calendar date.
WITH d AS (
    SELECT origin_code || '-' || dest_code AS route, dep_delay_minutes,
           try_strptime(printf('%04d-%02d-%02d', 2024, month, day_of_month), '%Y-%m-%d')::DATE AS flight_date
    FROM fact_flights
    WHERE cancelled = 0 AND dep_delay_minutes IS NOT NULL AND day_of_month > 0 AND month BETWEEN 1 AND 12
), g AS (
    SELECT route, flight_date,
           sign(sum(dep_delay_minutes)) * ((200 * abs(sum(dep_delay_minutes)) + count(*)) // (2 * count(*))) AS hh
    FROM d WHERE flight_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.route, a.flight_date, a.hh::DOUBLE / 100 AS avg_delay_today, b.hh::DOUBLE / 100 AS avg_delay_yesterday,
       (a.hh - b.hh)::DOUBLE / 100 AS delay_change
FROM g a JOIN g b ON a.route = b.route AND b.flight_date = a.flight_date - INTERVAL 1 DAY
