-- Exact median departure delay per route beside the mean.
SELECT origin_code || '-' || dest_code AS route, count(*)::BIGINT AS flights,
       median(dep_delay_minutes)::DOUBLE AS median_delay,
       (sign(sum(dep_delay_minutes)) * ((200 * abs(sum(dep_delay_minutes)) + count(*)) // (2 * count(*))))::DOUBLE / 100 AS avg_delay
FROM fact_flights WHERE cancelled = 0 AND dep_delay_minutes IS NOT NULL GROUP BY 1
