-- Delay recovered in the air and elapsed time against schedule, per route.
WITH g AS (
    SELECT origin_code || '-' || dest_code AS route, count(*) AS flights,
           sum(dep_delay_minutes - arr_delay_minutes) AS rs, count(dep_delay_minutes - arr_delay_minutes) AS rn,
           sum(actual_elapsed_minutes - crs_elapsed_minutes) AS es, count(actual_elapsed_minutes - crs_elapsed_minutes) AS en
    FROM fact_flights WHERE cancelled = 0 GROUP BY 1
)
SELECT route, flights::BIGINT AS flights,
       CASE WHEN rn > 0 THEN (sign(rs) * ((200 * abs(rs) + rn) // (2 * rn)))::DOUBLE / 100 END AS avg_recovered_minutes,
       CASE WHEN en > 0 THEN (sign(es) * ((200 * abs(es) + en) // (2 * en)))::DOUBLE / 100 END AS avg_elapsed_over_schedule
FROM g
