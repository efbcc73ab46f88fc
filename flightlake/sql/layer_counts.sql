-- Row counts per layer after one refresh and whether they agree.
WITH c AS (
    SELECT (SELECT count(*) FROM events_raw) AS raw,
           (SELECT count(*) FROM bronze_valid) AS valid,
           (SELECT count(*) FROM events_raw) - (SELECT count(*) FROM bronze_valid) AS quarantine,
           (SELECT count(*) FROM silver_merged) AS silver,
           (SELECT count(*) FROM silver_flights) AS prior,
           (SELECT count(*) FROM fact_flights) AS fact
)
SELECT 'raw' AS layer, raw::BIGINT AS rows, raw > 0 AS ok FROM c
UNION ALL SELECT 'valid', valid::BIGINT, valid + quarantine = raw FROM c
UNION ALL SELECT 'quarantine', quarantine::BIGINT, valid + quarantine = raw FROM c
UNION ALL SELECT 'silver', silver::BIGINT, silver > 0 AND silver <= prior + valid FROM c
UNION ALL SELECT 'fact', fact::BIGINT, fact = silver FROM c
