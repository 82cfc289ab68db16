-- uses: checked_trade
SELECT doc_id, row_no, period, flow, if(error_field IS NULL, country, NULL) AS country,
       if(error_field IS NULL, fob_usd, NULL) AS fob_usd, if(error_field IS NULL, weight_kg, NULL) AS weight_kg,
       error_field
FROM checked_trade
