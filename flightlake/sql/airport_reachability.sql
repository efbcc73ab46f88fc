-- Fewest flown flights from the busiest origin airport to every reachable airport.
WITH RECURSIVE edges AS (
    SELECT DISTINCT origin_code AS src, dest_code AS dst FROM fact_flights WHERE cancelled = 0
), hub AS (
    SELECT origin_code FROM fact_flights GROUP BY 1 ORDER BY count(*) DESC, origin_code LIMIT 1
), n AS (SELECT count(*) AS k FROM (SELECT src FROM edges UNION SELECT dst FROM edges)),
r(airport_code, hops) AS (
    SELECT origin_code, 0 FROM hub
    UNION
    SELECT e.dst, r.hops + 1 FROM r JOIN edges e ON e.src = r.airport_code WHERE r.hops < (SELECT k FROM n)
)
SELECT airport_code, min(hops)::INTEGER AS hops FROM r GROUP BY 1
