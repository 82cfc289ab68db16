-- Every customs record with its values and its first failing key.
-- uses: trade_records, trade_numbers
SELECT trade_records.*, json_extract_string(record, '$.country') AS country, fob_usd, weight_kg,
       json_extract_string(record, '$.coNcm') AS concm,
       json_extract_string(record, '$.co_ncm') AS co_ncm,
       json_extract_string(record, '$.ncm') AS ncm,
       CASE WHEN json_type(record, '$.country') IS DISTINCT FROM 'VARCHAR' THEN 'country'
            WHEN fob_usd IS NULL THEN 'metricFOB'
            WHEN weight_kg IS NULL THEN 'metricKG'
            WHEN json_type(record, '$.coNcm') NOT IN ('NULL', 'VARCHAR') THEN 'coNcm'
            WHEN json_type(record, '$.ncm') NOT IN ('NULL', 'VARCHAR') THEN 'ncm'
            WHEN json_type(record, '$.co_ncm') NOT IN ('NULL', 'VARCHAR') THEN 'co_ncm'
       END AS error_field
FROM trade_records
LEFT JOIN (
    SELECT doc_id, row_no, max(number) FILTER (key = 'metricFOB') AS fob_usd,
           max(number) FILTER (key = 'metricKG') AS weight_kg
    FROM trade_numbers
    GROUP BY ALL
) USING (doc_id, row_no)
