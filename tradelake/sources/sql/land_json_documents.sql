-- uses: json_documents
SELECT source, doc_id, period, sha256(body) AS body_sha256
FROM json_documents
WHERE 0 < CASE source
    WHEN 'fx' THEN json_array_length(document, '$.value')
    WHEN 'crop' THEN list_max(json_array_length(document, '$.sheets.*'))
    ELSE list_max(json_array_length(
        document, ['$.export.data.list', '$.export.data', '$.import.data.list', '$.import.data']))
END
QUALIFY rank() OVER (PARTITION BY source, period ORDER BY fetched_at DESC, if(source = 'trade', 0, doc_id) DESC) = 1
