-- Every quote with its values and its first failing key.
-- uses: json_documents
WITH quotes AS (
    SELECT doc_id, period, unnest(items) AS record, generate_subscripts(items, 1)::INT AS row_no
    FROM (SELECT *, json_extract(document, '$.value[*]') AS items FROM json_documents WHERE source = 'fx')
), texts AS (
    SELECT *, split_part(json_extract_string(record, '$.dataHoraCotacao'), ' ', 1) AS day_text,
           regexp_replace(record ->> '$.cotacaoCompra', '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS buy_text,
           regexp_replace(record ->> '$.cotacaoVenda', '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS sell_text,
           '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?' AS decimal_number
    FROM quotes
)
SELECT doc_id, row_no, period, record,
       if(regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), try_cast(day_text AS DATE), NULL) AS quote_date,
       if(regexp_full_match(buy_text, decimal_number), try_cast(buy_text AS DOUBLE), NULL) AS buy,
       if(regexp_full_match(sell_text, decimal_number), try_cast(sell_text AS DOUBLE), NULL) AS sell,
       CASE WHEN quote_date IS NULL THEN 'dataHoraCotacao'
            WHEN isfinite(buy) IS NOT TRUE THEN 'cotacaoCompra'
            WHEN isfinite(sell) IS NOT TRUE THEN 'cotacaoVenda'
       END AS error_field
FROM texts
