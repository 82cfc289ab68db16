WITH pages AS (
    SELECT doc_id, generate_subscripts(page_texts, 1) AS page_no,
           regexp_replace(upper(unnest(page_texts)), '[\s\v\x85\pZ]+', ' ', 'g') AS text
    FROM port_reports
), marked AS (
    SELECT *, [upper(regexp_replace(cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) FOR cell IN cells] AS labels,
           [position FOR position IN range(len(cells)) IF labels[position + 1] = 'TOTAL'] AS headings
    FROM port_grid
), candidates AS (
    SELECT doc_id, page_no, table_no, arg_min(headings, row_no) FILTER (len(headings) >= 2) AS found
    FROM marked JOIN pages USING (doc_id, page_no)
    WHERE contains(text, 'MOVIMENTO GERAL NO PORTO DE') AND NOT contains(text, 'ACUMULADO')
    GROUP BY doc_id, page_no, table_no
    HAVING found IS NOT NULL AND bool_or('TOTAL GERAL' IN (labels[1], labels[2]))
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY page_no, table_no) = 1
)
SELECT doc_id, page_no::INT AS page_no, table_no, found[1]::INT AS import_col, found[2]::INT AS export_col
FROM port_reports LEFT JOIN candidates USING (doc_id)
