-- uses: checked_crop, published_documents
SELECT doc_id, row_no, period, crop, state, production_kt
FROM checked_crop JOIN published_documents USING (doc_id)
WHERE source = 'crop' AND production_kt IS NOT NULL
