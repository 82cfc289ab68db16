-- Every value of every customs record that reads as a metric.
-- uses: trade_records
WITH fields AS (
    SELECT doc_id, row_no, key, json_type(record, '/' || key) AS kind,
           regexp_replace(json_extract_string(record, '/' || key), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS text,
           replace(replace(text, '.', ''), ',', '.') AS digits
    FROM (SELECT *, unnest(list_distinct(json_keys(record))) AS key FROM trade_records)
)
SELECT doc_id, row_no, key,
       CASE WHEN kind = 'NULL' OR (kind = 'VARCHAR' AND text IN ('', '-', 'None')) THEN 0
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(text AS DOUBLE)
            WHEN kind = 'VARCHAR' AND regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(digits AS DOUBLE)
       END AS number
FROM fields
WHERE isfinite(number)
