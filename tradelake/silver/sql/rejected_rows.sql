-- The rejects of all sources, without the columns whose wording or value is a run's own.
-- uses: fetched_documents, checked_trade, checked_fx, checked_crop, port_cells, validate_port_rows
SELECT rejects.*, period, file_name AS source_file,
       if(source = 'port', 'erro_tipagem_numerica', 'erro_generico') AS category
FROM (
    SELECT 'port' AS source, doc_id, row_no, direction AS operation, page_no, 'volume_toneladas' AS field,
           cell AS raw_value, commodity AS subject
    FROM port_cells SEMI JOIN (FROM validate_port_rows WHERE NOT valid) USING (doc_id, row_no, direction)
    UNION ALL
    SELECT 'fx', doc_id, row_no, 'Cambio Mensal', NULL, error_field, record ->> ('/' || error_field), 'Dolar/PTAX'
    FROM checked_fx WHERE error_field IS NOT NULL
    UNION ALL
    SELECT 'trade', doc_id, row_no, flow, NULL, error_field, record ->> ('/' || error_field), 'Balança Comercial'
    FROM checked_trade WHERE error_field IS NOT NULL
    UNION ALL
    SELECT 'crop', doc_id, row_no, 'Filtro Geográfico', NULL, 'producao_mil_t', record ->> '/Unnamed: 8', crop
    FROM checked_crop WHERE production_kt IS NULL
) AS rejects
JOIN fetched_documents USING (source, doc_id)
