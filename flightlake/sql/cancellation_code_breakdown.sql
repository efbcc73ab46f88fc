-- Each carrier's cancelled flights by cancellation code.
WITH g AS (
    SELECT carrier_code, cancellation_code, count(*) AS flights
    FROM fact_flights WHERE cancelled = 1 GROUP BY 1, 2
), t AS (SELECT *, sum(flights) OVER (PARTITION BY carrier_code) AS total FROM g)
SELECT carrier_code, cancellation_code, flights::BIGINT AS flights,
       ((200 * 100 * flights + total) // (2 * total))::DOUBLE / 100 AS share_pct
FROM t
