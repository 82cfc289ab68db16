-- uses: json_documents
WITH sheets AS (
    SELECT doc_id, period, unnest(names) AS sheet, generate_subscripts(names, 1) AS position
    FROM (SELECT *, json_keys(document, '$.sheets') AS names FROM json_documents WHERE source = 'crop')
), candidates AS (
    SELECT *, list_position(
        CASE crop
            WHEN 'Soja em Grãos' THEN ['Soja']
            WHEN 'Trigo' THEN ['Trigo', 'Trigo Total', 'Trigo ' || (year(period) - (month(period) <= 6)::INT),
                               'Trigo ' || year(period)]
            ELSE [crop || ' Total', crop]
        END, sheet) AS priority
    FROM (SELECT *, unnest(['Soja em Grãos', 'Milho', 'Trigo', 'Arroz', 'Feijão']) AS crop FROM sheets)
)
SELECT doc_id, crop, period, sheet, priority IS NOT NULL AS by_alias
FROM candidates
WHERE priority IS NOT NULL OR regexp_full_match(lower(sheet), lower(crop) || '[\s\v\x85\pZ]+' || '[0-9]{4}')
QUALIFY row_number() OVER (PARTITION BY doc_id, crop ORDER BY priority NULLS LAST, position) = 1
