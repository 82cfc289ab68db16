-- Every batch of every source with its verdict and the ids of its documents.
-- uses: json_documents, checked_trade, checked_fx, checked_crop, validate_port_rows, port_coverage_check
WITH counts AS (
    SELECT 'trade' AS source, doc_id, count(*) AS tried, count(error_field) AS failed FROM checked_trade GROUP BY ALL
    UNION ALL SELECT 'fx', doc_id, count(*), count(error_field) FROM checked_fx GROUP BY ALL
    UNION ALL SELECT 'crop', doc_id, count(*), count(*) - count(production_kt) FROM checked_crop GROUP BY ALL
    UNION ALL SELECT 'port', doc_id, count(*), count(*) - count(tonnes) FROM validate_port_rows GROUP BY ALL
), documents AS (
    SELECT source, doc_id, period, fetched_at, NULL AS port_id, document IS NOT NULL AS readable, true AS covered
    FROM json_documents
    UNION ALL
    SELECT 'port', doc_id, period, fetched_at, port_id, table_no IS NOT NULL, covered
    FROM port_reports JOIN locate_port_table USING (doc_id) JOIN port_coverage_check USING (doc_id)
), batches AS (
    SELECT source, period, port_id, fetched_at, min(doc_id) AS batch_id, list(doc_id) AS doc_ids,
           coalesce(sum(tried), 0)::BIGINT AS attempts, coalesce(sum(failed), 0)::BIGINT AS rejects,
           CASE WHEN NOT bool_and(readable) THEN 'unreadable'
                WHEN rejects * 20 > attempts THEN 'too_many_rejects'
                WHEN NOT bool_and(covered) THEN 'not_covered'
                WHEN rejects = attempts THEN 'empty'
                ELSE 'passed'
           END AS verdict
    FROM documents LEFT JOIN counts USING (source, doc_id)
    GROUP BY source, period, port_id, fetched_at, if(source = 'trade', 0, doc_id)
)
SELECT *, verdict = 'passed' AND 1 = row_number() OVER (
    PARTITION BY source, period, port_id, verdict ORDER BY fetched_at DESC, batch_id DESC) AS published
FROM batches
