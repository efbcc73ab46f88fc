-- Same-day connections per airport, from all pairs of flown flights, and the share that delays broke.
WITH f AS (
    SELECT *, crs_arr_time // 100 * 60 + crs_arr_time % 100 AS due, crs_dep_time // 100 * 60 + crs_dep_time % 100 AS leaves
    FROM fact_flights WHERE cancelled = 0
), p AS (
    SELECT a.dest_code AS airport_code, a.due + a.arr_delay_minutes > b.leaves + b.dep_delay_minutes AS missed
    FROM f a JOIN f b ON a.month = b.month AND a.day_of_month = b.day_of_month AND b.origin_code = a.dest_code
     AND b.dest_code <> a.origin_code AND a.crs_arr_time > a.crs_dep_time AND b.leaves - a.due BETWEEN 45 AND 180
    WHERE a.arr_delay_minutes IS NOT NULL AND b.dep_delay_minutes IS NOT NULL
), c AS (SELECT airport_code, count(*) AS connections, count(*) FILTER (WHERE missed) AS missed FROM p GROUP BY 1)
SELECT airport_code, connections, missed, ((20000 * missed + connections) // (2 * connections))::DOUBLE / 100 AS missed_pct FROM c
