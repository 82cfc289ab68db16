-- uses: judged_batches, port_coverage_check
SELECT port_id, period, count(*) AS editions, count(*) FILTER (verdict <> 'passed') AS blocked,
       max(batch_id) FILTER (published) AS current_doc_id, max(valid_tonnes) FILTER (published) AS tonnes,
       bool_or(published) AND NOT last(published ORDER BY fetched_at, batch_id) AS stale
FROM judged_batches JOIN port_coverage_check ON batch_id = doc_id
WHERE source = 'port'
GROUP BY port_id, period
