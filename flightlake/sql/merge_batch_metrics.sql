-- What each daily Silver merge does: inserted, updated and ignored keys, and the Silver size after it.
WITH offers AS (
    SELECT month, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time,
           (eh_enqueued_time AT TIME ZONE 'UTC')::DATE AS day, max(eh_enqueued_time) AS t
    FROM accepted GROUP BY ALL
), prior AS (
    SELECT month, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time,
           NULL::DATE AS day, eh_enqueued_time AS t FROM silver_flights
), j AS (
    SELECT *, count(*) OVER w AS seen, max(t) OVER w AS best
    FROM (SELECT * FROM offers UNION ALL SELECT * FROM prior)
    WINDOW w AS (PARTITION BY month, day_of_month, carrier_code, flight_num, origin_code, dest_code, crs_dep_time
                 ORDER BY day ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), per_day AS (
    SELECT day, count(*) FILTER (WHERE seen = 0) AS inserted,
           count(*) FILTER (WHERE seen > 0 AND t > best) AS updated,
           count(*) FILTER (WHERE seen > 0 AND NOT (t > best)) AS ignored
    FROM j WHERE day IS NOT NULL GROUP BY day
), d AS (SELECT (eh_enqueued_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS deliveries FROM accepted GROUP BY 1)
SELECT d.day, d.deliveries::BIGINT AS deliveries, inserted::BIGINT AS inserted, updated::BIGINT AS updated,
       ignored::BIGINT AS ignored,
       ((SELECT count(*) FROM silver_flights) + sum(inserted) OVER (ORDER BY d.day))::BIGINT AS silver_rows
FROM d JOIN per_day USING (day)
