-- uses: validate_port_rows, published_documents
SELECT doc_id, row_no, direction, port_id, period, commodity, tonnes
FROM validate_port_rows JOIN published_documents USING (doc_id)
WHERE source = 'port' AND valid
