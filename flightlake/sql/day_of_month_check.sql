-- Silver flights whose day of month is missing or impossible in 2024.
WITH s AS (
    SELECT *, CASE WHEN month BETWEEN 1 AND 12 AND day_of_month > 0
                   THEN try_strptime(printf('%04d-%02d-%02d', 2024, month, day_of_month), '%Y-%m-%d') END AS dt
    FROM silver_merged
)
SELECT month, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time,
       CASE WHEN day_of_month IS NULL THEN 'null_day' ELSE 'out_of_range' END AS problem
FROM s WHERE day_of_month IS NULL OR dt IS NULL
