-- uses: checked_fx, published_documents
SELECT doc_id, row_no, period, quote_date, buy, sell
FROM checked_fx JOIN published_documents USING (doc_id)
WHERE source = 'fx' AND error_field IS NULL
