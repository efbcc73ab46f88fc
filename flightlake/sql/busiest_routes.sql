-- Ten routes with the most flights, cancelled included.
SELECT origin_code || '-' || dest_code AS route, count(*)::BIGINT AS flight_count
FROM fact_flights GROUP BY 1 ORDER BY flight_count DESC, route ASC NULLS FIRST LIMIT 10
