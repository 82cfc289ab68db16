-- Every state row of the chosen sheets. production_kt is null where it cannot be read.
-- uses: json_documents, choose_crop_sheets
WITH records AS (
    SELECT doc_id, period, crop, unnest(items) AS record, generate_subscripts(items, 1) AS position
    FROM (
        SELECT doc_id, period, crop, json_extract(json_extract(document, '/sheets/' || sheet), '$[*]') AS items
        FROM choose_crop_sheets JOIN json_documents USING (doc_id, period)
        WHERE source = 'crop'
    )
), texts AS (
    SELECT *, upper(regexp_replace(record ->> '/Unnamed: 0', '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS state,
           json_type(record, '/Unnamed: 8') AS kind,
           regexp_replace(record ->> '/Unnamed: 8', '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS text,
           if(kind = 'VARCHAR', replace(replace(text, '.', ''), ',', '.'), text) AS digits
    FROM records
)
SELECT doc_id, period, crop, state, record,
       (row_number() OVER (
           PARTITION BY doc_id
           ORDER BY list_position(['Soja em Grãos', 'Milho', 'Trigo', 'Arroz', 'Feijão'], crop), position
       ))::INT AS row_no,
       CASE WHEN text IS NULL OR text IN ('', '-', 'None', 'nan', 'NaN') THEN 0
            WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(digits AS DOUBLE))
            THEN try_cast(digits AS DOUBLE)
       END AS production_kt
FROM texts
WHERE list_contains(
    string_split('AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO', ' '), state)
