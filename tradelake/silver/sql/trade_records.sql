-- Every customs record, numbered within its page.
-- uses: json_documents
WITH lists AS (
    SELECT doc_id, period, fetched_at, flow, json_extract(document, '$.' || flow || '.data') AS data,
           if(json_type(data, '$.list') = 'ARRAY', json_extract(data, '$.list[*]'), json_extract(data, '$[*]')) AS items
    FROM (SELECT *, unnest(['export', 'import']) AS flow FROM json_documents WHERE source = 'trade')
)
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY flow, position))::INT AS row_no,
       period, fetched_at, flow, record
FROM (
    SELECT doc_id, period, fetched_at, flow, unnest(items) AS record, generate_subscripts(items, 1) AS position
    FROM lists
)
WHERE json_type(record) = 'OBJECT'
