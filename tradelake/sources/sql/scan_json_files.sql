-- uses: json_documents
SELECT source, doc_id, period, strlen(body) AS size_bytes, document IS NOT NULL AS readable,
       list_sort(list_distinct(json_keys(document))) AS top_keys
FROM json_documents
WHERE body <> ''
