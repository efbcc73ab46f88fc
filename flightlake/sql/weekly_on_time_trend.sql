-- Weekly on-time rate per carrier and its change from the previous week present.
WITH d AS (
    SELECT carrier_code, dep_delay_minutes, try_strptime(printf('%04d-%02d-%02d', 2024, month, day_of_month), '%Y-%m-%d')::DATE AS dt
    FROM fact_flights WHERE cancelled = 0 AND day_of_month IS NOT NULL AND month BETWEEN 1 AND 12 AND day_of_month > 0
), g AS (
    SELECT carrier_code, date_trunc('week', dt)::DATE AS week_start, count(*) AS flown,
           count(*) FILTER (WHERE dep_delay_minutes < 15) AS ontime
    FROM d WHERE dt IS NOT NULL GROUP BY 1, 2
), h AS (SELECT *, (200 * 100 * ontime + flown) // (2 * flown) AS hh FROM g)
SELECT carrier_code, week_start, flown::BIGINT AS flown, hh::DOUBLE / 100 AS on_time_rate_pct,
       (hh - lag(hh) OVER (PARTITION BY carrier_code ORDER BY week_start))::DOUBLE / 100 AS change_pct_points
FROM h
