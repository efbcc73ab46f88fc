-- Ten highest cancellation rates among routes with at least 20 flights.
WITH g AS (
    SELECT origin_code || '-' || dest_code AS route, count(*) AS total_flights,
           count(*) FILTER (WHERE cancelled = 1) AS cancelled_flights
    FROM fact_flights GROUP BY 1 HAVING count(*) >= 20
), h AS (
    SELECT *, (200 * 100 * cancelled_flights + total_flights) // (2 * total_flights) AS hh FROM g
)
SELECT route, total_flights::BIGINT AS total_flights, cancelled_flights::BIGINT AS cancelled_flights,
       hh::DOUBLE / 100 AS cancellation_rate_pct
FROM h ORDER BY hh DESC, route ASC NULLS FIRST LIMIT 10
