-- Routes whose rounded mean delay exceeds the flight-weighted network mean.
WITH r AS (
    SELECT origin_code || '-' || dest_code AS route, count(*) AS total_flights,
           sum(dep_delay_minutes) AS s, count(*) AS n,
           sign(sum(dep_delay_minutes)) * ((200 * abs(sum(dep_delay_minutes)) + count(*)) // (2 * count(*))) AS hh
    FROM fact_flights WHERE cancelled = 0 AND dep_delay_minutes IS NOT NULL
    GROUP BY 1 HAVING count(*) >= 30
), b AS (SELECT sum(s) AS ts, sum(n) AS tn FROM r),
x AS (SELECT r.*, b.ts, b.tn, r.hh * b.tn - 100 * b.ts AS diff FROM r, b)
SELECT route, hh::DOUBLE / 100 AS route_avg_delay,
       (sign(ts) * ((200 * abs(ts) + tn) // (2 * tn)))::DOUBLE / 100 AS network_avg_delay,
       (sign(diff) * ((2 * abs(diff) + tn) // (2 * tn)))::DOUBLE / 100 AS minutes_worse_than_network,
       total_flights::BIGINT AS total_flights
FROM x WHERE diff > 0 ORDER BY diff DESC, route
