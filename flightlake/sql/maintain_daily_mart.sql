-- Daily figures per departure airport, from the current version of every flight.
SELECT month, day_of_month, origin_code, count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE cancelled = 0)::BIGINT AS flown,
       count(*) FILTER (WHERE cancelled = 1)::BIGINT AS cancelled,
       count(*) FILTER (WHERE cancelled = 0 AND dep_delay_minutes >= 15)::BIGINT AS delayed_15,
       coalesce(sum(dep_delay_minutes) FILTER (WHERE cancelled = 0), 0)::BIGINT AS dep_delay_minutes
FROM silver_merged GROUP BY 1, 2, 3
