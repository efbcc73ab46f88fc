-- Latest enqueue time and its age in whole minutes at 2024-04-01 UTC, per partition and overall.
WITH l AS (
    SELECT partition_id, max(enqueued_time) AS latest FROM flight_events GROUP BY partition_id
    UNION ALL SELECT NULL, max(enqueued_time) FROM flight_events
), a AS (
    SELECT *, floor((epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(latest)) / 60000000)::BIGINT AS age_minutes FROM l
)
SELECT partition_id, latest, age_minutes, age_minutes <= 1440 AS ok FROM a
