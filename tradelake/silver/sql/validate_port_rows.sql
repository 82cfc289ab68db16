-- uses: port_cells
SELECT doc_id, row_no, direction, port_id, period, page_no, commodity, tonnes, tonnes IS NOT NULL AS valid
FROM port_cells
WHERE lower(commodity) NOT IN ('', 'total geral', 'soma', 'outros')
  AND (regexp_matches(commodity, '\p{Ll}') OR NOT regexp_matches(commodity, '\p{Lu}'))
  AND (coalesce(cell, '') = '' OR text NOT IN ('', '-', 'None'))
