-- Delay-cause minutes per carrier with each cause's share of that carrier's total.
WITH d AS (SELECT * FROM fact_flights WHERE dep_delay_minutes >= 15),
causes AS (
    SELECT carrier_code, 'carrier' AS delay_type, carrier_delay_minutes AS m FROM d
    UNION ALL SELECT carrier_code, 'weather', weather_delay_minutes FROM d
    UNION ALL SELECT carrier_code, 'nas', nas_delay_minutes FROM d
    UNION ALL SELECT carrier_code, 'security', security_delay_minutes FROM d
    UNION ALL SELECT carrier_code, 'late_aircraft', late_aircraft_delay_minutes FROM d
), g AS (
    SELECT carrier_code, delay_type, sum(m) AS total FROM causes WHERE m > 0 GROUP BY 1, 2
), t AS (SELECT *, sum(total) OVER (PARTITION BY carrier_code) AS ct FROM g)
SELECT carrier_code, delay_type, total::BIGINT AS total_delay_minutes,
       ((200 * 100 * total + ct) // (2 * ct))::DOUBLE / 100 AS pct_of_carrier_delay
FROM t
