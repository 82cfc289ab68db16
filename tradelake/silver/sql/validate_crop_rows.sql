-- uses: checked_crop
SELECT doc_id, row_no, period, crop, state, production_kt, production_kt IS NOT NULL AS valid
FROM checked_crop
