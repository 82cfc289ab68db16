-- uses: trade_records
WITH fields AS (
    SELECT period, field, month_records, json_type(record, '/' || field) AS kind
    FROM (
        SELECT *, unnest(list_distinct(json_keys(record))) AS field
        FROM (SELECT *, count(*) OVER (PARTITION BY period) AS month_records FROM trade_records)
    )
), counts AS (
    SELECT period, field,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind)
           END AS json_type,
           count(*) AS records, count(*) / max(month_records) AS share
    FROM fields
    GROUP BY ALL
)
SELECT *, field IN ('country', 'metricFOB', 'metricKG', 'coNcm', 'co_ncm', 'ncm') AS expected,
       period = min(period) OVER (PARTITION BY field, json_type) AS is_new
FROM counts
