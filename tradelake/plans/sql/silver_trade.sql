-- uses: checked_trade, published_documents
SELECT doc_id, row_no, period, flow, country, fob_usd, weight_kg, concm, co_ncm, ncm
FROM checked_trade JOIN published_documents USING (doc_id)
WHERE source = 'trade' AND error_field IS NULL
