-- Volume, delay, on-time and cancellation rates per haul-distance bucket.
WITH b AS (
    SELECT *, CASE WHEN distance_miles < 500 THEN 1 WHEN distance_miles < 1500 THEN 2
                   WHEN distance_miles < 3000 THEN 3 ELSE 4 END AS bn
    FROM fact_flights WHERE distance_miles IS NOT NULL
), g AS (
    SELECT bn, count(*) AS total_flights,
           sum(dep_delay_minutes) FILTER (WHERE cancelled = 0) AS s,
           count(dep_delay_minutes) FILTER (WHERE cancelled = 0) AS n,
           count(*) FILTER (WHERE cancelled = 0) AS flown,
           count(*) FILTER (WHERE cancelled = 0 AND dep_delay_minutes < 15) AS ontime,
           count(*) FILTER (WHERE cancelled = 1) AS canc
    FROM b GROUP BY bn
)
SELECT CASE bn WHEN 1 THEN 'Short-haul (<500 mi)' WHEN 2 THEN 'Medium-haul (500-1500 mi)'
               WHEN 3 THEN 'Long-haul (1500-3000 mi)' ELSE 'Ultra-long-haul (3000+ mi)' END AS distance_bucket,
       total_flights::BIGINT AS total_flights,
       CASE WHEN n > 0 THEN (sign(s) * ((200 * abs(s) + n) // (2 * n)))::DOUBLE / 100 END AS avg_delay_minutes,
       CASE WHEN flown > 0 THEN ((200 * 100 * ontime + flown) // (2 * flown))::DOUBLE / 100 END AS on_time_rate_pct,
       ((200 * 100 * canc + total_flights) // (2 * total_flights))::DOUBLE / 100 AS cancellation_rate_pct
FROM g ORDER BY bn
