-- Mean delay and on-time rate of flown flights per scheduled departure block.
WITH g AS (
    SELECT dep_time_block, count(*) AS flights,
           sum(dep_delay_minutes) AS s, count(dep_delay_minutes) AS n,
           count(*) FILTER (WHERE dep_delay_minutes < 15) AS ontime
    FROM fact_flights WHERE cancelled = 0 GROUP BY 1
)
SELECT dep_time_block, flights::BIGINT AS flights,
       CASE WHEN n > 0 THEN (sign(s) * ((200 * abs(s) + n) // (2 * n)))::DOUBLE / 100 END AS avg_dep_delay,
       ((200 * 100 * ontime + flights) // (2 * flights))::DOUBLE / 100 AS on_time_rate_pct
FROM g ORDER BY dep_time_block ASC NULLS FIRST
