-- uses: json_documents, checked_trade
SELECT period, fetched_at, count(*) AS pages, count(*) - count(document) AS unreadable_pages,
       coalesce(sum(tried), 0)::BIGINT AS attempts, coalesce(sum(failed), 0)::BIGINT AS rejects,
       100 * rejects / nullif(attempts, 0) AS reject_pct, unreadable_pages > 0 OR rejects * 20 > attempts AS alert
FROM json_documents
LEFT JOIN (SELECT doc_id, count(*) AS tried, count(error_field) AS failed FROM checked_trade GROUP BY ALL) USING (doc_id)
WHERE source = 'trade'
GROUP BY period, fetched_at
