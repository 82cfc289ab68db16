-- uses: checked_fx
SELECT doc_id, row_no, period, if(error_field IS NULL, quote_date, NULL) AS quote_date,
       if(error_field IS NULL, buy, NULL) AS buy, if(error_field IS NULL, sell, NULL) AS sell, error_field
FROM checked_fx
