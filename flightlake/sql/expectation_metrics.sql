-- Pass and fail counts per required-field expectation over every raw delivery.
SELECT 'MONTH IS NOT NULL' AS rule, count("MONTH")::BIGINT AS passed, (count(*) - count("MONTH"))::BIGINT AS failed FROM events_raw
UNION ALL SELECT 'ORIGIN IS NOT NULL', count("ORIGIN")::BIGINT, (count(*) - count("ORIGIN"))::BIGINT FROM events_raw
UNION ALL SELECT 'DEST IS NOT NULL', count("DEST")::BIGINT, (count(*) - count("DEST"))::BIGINT FROM events_raw
