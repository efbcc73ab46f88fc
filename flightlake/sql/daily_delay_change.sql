-- Fifteen largest rises of a route's rounded daily mean delay over its previous flown day.
WITH d AS (
    SELECT origin_code || '-' || dest_code AS route, day_of_month,
           sign(sum(dep_delay_minutes)) * ((200 * abs(sum(dep_delay_minutes)) + count(*)) // (2 * count(*))) AS hh
    FROM fact_flights
    WHERE cancelled = 0 AND dep_delay_minutes IS NOT NULL AND day_of_month IS NOT NULL
    GROUP BY 1, 2
), l AS (
    SELECT *, lag(hh) OVER (PARTITION BY route ORDER BY day_of_month) AS prev FROM d
)
SELECT route, day_of_month, hh::DOUBLE / 100 AS avg_delay_today, prev::DOUBLE / 100 AS avg_delay_yesterday,
       (hh - prev)::DOUBLE / 100 AS delay_change
FROM l WHERE prev IS NOT NULL ORDER BY hh - prev DESC, route, day_of_month LIMIT 15
