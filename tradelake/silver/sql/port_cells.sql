-- The import and export cell of every row of each report's main table. tonnes is null unless it is a number.
-- uses: locate_port_table
WITH labelled AS (
    SELECT *, [trim(regexp_replace(cell, '[\s\v\x85\pZ]+', ' ', 'g')) FOR cell IN cells[:2]] AS labels,
           unnest(['Importação', 'Exportação']) AS direction
    FROM port_grid JOIN locate_port_table USING (doc_id, page_no, table_no)
    WHERE len(cells) > export_col
)
SELECT doc_id, row_no, direction, port_id, period, page_no, cells,
       coalesce(nullif(labels[2], ''), labels[1]) AS commodity,
       cells[1 + if(direction = 'Importação', import_col, export_col)] AS cell,
       regexp_replace(cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS text,
       replace(replace(text, '.', ''), ',', '.') AS digits,
       CASE WHEN coalesce(cell, '') = '' THEN 0
            WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(digits AS DOUBLE))
            THEN try_cast(digits AS DOUBLE)
       END AS tonnes
FROM labelled JOIN port_reports USING (doc_id)
