-- Running daily flights and cancellations for the three busiest routes.
WITH top AS (
    SELECT origin_code, dest_code FROM fact_flights GROUP BY 1, 2
    ORDER BY count(*) DESC, origin_code || '-' || dest_code ASC NULLS FIRST LIMIT 3
), daily AS (
    SELECT f.origin_code || '-' || f.dest_code AS route, day_of_month, count(*) AS daily_flights,
           count(*) FILTER (WHERE cancelled = 1) AS daily_cancelled
    FROM fact_flights f SEMI JOIN top t ON f.origin_code = t.origin_code AND f.dest_code = t.dest_code
    GROUP BY 1, 2
), run AS (
    SELECT *, sum(daily_flights) OVER w AS cf, sum(daily_cancelled) OVER w AS cc
    FROM daily
    WINDOW w AS (PARTITION BY route ORDER BY day_of_month ASC NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT route, day_of_month, daily_flights::BIGINT AS daily_flights, daily_cancelled::BIGINT AS daily_cancelled,
       cf::BIGINT AS cumulative_flights, cc::BIGINT AS cumulative_cancelled,
       ((200 * 100 * cc + cf) // (2 * cf))::DOUBLE / 100 AS rolling_cancellation_rate_pct
FROM run ORDER BY route, day_of_month ASC NULLS FIRST
