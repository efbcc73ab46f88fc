-- Monthly performance per carrier.
WITH g AS (
    SELECT carrier_code, month, count(*) AS flights,
           count(*) FILTER (WHERE cancelled = 1) AS canc,
           sum(dep_delay_minutes) FILTER (WHERE cancelled = 0) AS s, count(dep_delay_minutes) FILTER (WHERE cancelled = 0) AS n,
           count(*) FILTER (WHERE cancelled = 0) AS flown,
           count(*) FILTER (WHERE cancelled = 0 AND dep_delay_minutes < 15) AS ontime
    FROM fact_flights GROUP BY 1, 2
)
SELECT carrier_code, month, flights::BIGINT AS flights, canc::BIGINT AS cancelled,
       ((200 * 100 * canc + flights) // (2 * flights))::DOUBLE / 100 AS cancellation_rate_pct,
       CASE WHEN n > 0 THEN (sign(s) * ((200 * abs(s) + n) // (2 * n)))::DOUBLE / 100 END AS avg_dep_delay,
       CASE WHEN flown > 0 THEN ((200 * 100 * ontime + flown) // (2 * flown))::DOUBLE / 100 END AS on_time_rate_pct
FROM g
