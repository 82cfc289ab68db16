-- uses: checked_trade, trade_numbers
WITH repaired AS (
    SELECT checked_trade.*, number AS repaired_usd,
           error_field IS NOT NULL
           AND coalesce(json_type(record, '$.country'), json_type(record, '$.pais')) = 'VARCHAR'
           AND number IS NOT NULL AND weight_kg IS NOT NULL
           AND list_bool_and([
               regexp_full_match(coalesce(code::VARCHAR, 'null'), '(?s)null|".*|[0-9]+')
               FOR code IN json_extract(record, ['$.coNcm', '$.co_ncm', '$.ncm'])
           ]) AS is_recovered
    FROM checked_trade
    LEFT JOIN trade_numbers AS numbers
      ON (numbers.doc_id, numbers.row_no) = (checked_trade.doc_id, checked_trade.row_no)
     AND key = [name FOR name IN ['metricFOB', 'vl_fob', 'metricfob'] IF list_contains(json_keys(record), name)][1]
)
SELECT period, fetched_at, count(*) AS attempts, count(error_field) AS rejects,
       count(*) FILTER (is_recovered) AS recovered,
       coalesce(sum(repaired_usd) FILTER (is_recovered), 0) AS recovered_usd,
       rejects * 20 <= attempts AS passed_before, (rejects - recovered) * 20 <= attempts AS passes_now
FROM repaired
GROUP BY period, fetched_at
HAVING rejects > 0
