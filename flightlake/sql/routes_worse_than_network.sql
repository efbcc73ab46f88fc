-- Routes whose rounded mean delay exceeds the unweighted mean of rounded route means.
WITH r AS (
    SELECT origin_code || '-' || dest_code AS route, count(*) AS total_flights,
           sign(sum(dep_delay_minutes)) * ((200 * abs(sum(dep_delay_minutes)) + count(*)) // (2 * count(*))) AS hh
    FROM fact_flights WHERE cancelled = 0 AND dep_delay_minutes IS NOT NULL
    GROUP BY 1 HAVING count(*) >= 30
), b AS (SELECT sum(hh) AS s, count(*) AS k FROM r),
x AS (SELECT r.*, b.s, b.k, r.hh * b.k - b.s AS diff FROM r, b)
SELECT route, hh::DOUBLE / 100 AS route_avg_delay,
       (sign(s) * ((2 * abs(s) + k) // (2 * k)))::DOUBLE / 100 AS network_avg_delay,
       (sign(diff) * ((2 * abs(diff) + k) // (2 * k)))::DOUBLE / 100 AS minutes_worse_than_network,
       total_flights::BIGINT AS total_flights
FROM x WHERE diff > 0 ORDER BY diff DESC, route
