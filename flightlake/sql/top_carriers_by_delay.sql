-- Worst five carriers by mean departure delay over flown flights.
WITH g AS (
    SELECT carrier_code, sum(dep_delay_minutes) AS s, count(dep_delay_minutes) AS n, count(*) AS total_flights
    FROM fact_flights WHERE cancelled = 0 GROUP BY carrier_code
), h AS (
    SELECT *, CASE WHEN n > 0 THEN sign(s) * ((200 * abs(s) + n) // (2 * n)) END AS hh FROM g
)
SELECT carrier_code, hh::DOUBLE / 100 AS avg_delay_minutes, total_flights::BIGINT AS total_flights
FROM h ORDER BY hh DESC NULLS LAST, carrier_code ASC NULLS FIRST LIMIT 5
