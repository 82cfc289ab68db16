-- uses: json_documents
WITH counted AS (
    SELECT source, doc_id, period, CASE WHEN document IS NOT NULL THEN coalesce(CASE source
        WHEN 'fx' THEN json_array_length(document, '$.value')
        WHEN 'crop' THEN list_sum(json_array_length(document, '$.sheets.*'))
        ELSE list_sum(json_array_length(
            document, ['$.export.data.list', '$.export.data', '$.import.data.list', '$.import.data']))
    END, 0)::BIGINT END AS items
    FROM json_documents
)
SELECT source, doc_id, period,
       CASE WHEN items IS NULL THEN 'unreadable' WHEN items = 0 THEN 'empty' ELSE 'has_items' END AS outcome, items
FROM counted
