-- Delay minutes by cause for flights delayed 15 minutes or more, with shares.
WITH causes AS (
    SELECT 'carrier' AS delay_type, carrier_delay_minutes AS m FROM fact_flights WHERE dep_delay_minutes >= 15
    UNION ALL SELECT 'weather', weather_delay_minutes FROM fact_flights WHERE dep_delay_minutes >= 15
    UNION ALL SELECT 'nas', nas_delay_minutes FROM fact_flights WHERE dep_delay_minutes >= 15
    UNION ALL SELECT 'security', security_delay_minutes FROM fact_flights WHERE dep_delay_minutes >= 15
    UNION ALL SELECT 'late_aircraft', late_aircraft_delay_minutes FROM fact_flights WHERE dep_delay_minutes >= 15
), g AS (
    SELECT delay_type, sum(m) AS total FROM causes WHERE m > 0 GROUP BY 1
), t AS (SELECT *, sum(total) OVER () AS grand FROM g)
SELECT delay_type, total::BIGINT AS total_delay_minutes,
       ((200 * 100 * total + grand) // (2 * grand))::DOUBLE / 100 AS pct_of_total_delay
FROM t ORDER BY total DESC, delay_type
