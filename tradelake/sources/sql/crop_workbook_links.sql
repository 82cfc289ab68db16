WITH runs AS (
    SELECT page_id, url, unnest(found) AS run, generate_subscripts(found, 1) AS position
    FROM (SELECT *, regexp_extract_all(html, '(?i)(https?://|/)[^\s\pZ"''<>]*') AS found FROM listing_pages)
), links AS (
    SELECT *, split_part(run, name, 1) || name AS link,
           make_date(name[-9:-6]::INT, list_position(
               ['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez'],
               lower(name[-13:-11])), 1) AS period
    FROM (
        SELECT *, unnest(regexp_extract_all(run, '(?i)previsao_de_safra-por_produto-[a-z]{3}-[0-9]{4}\.xlsx')) AS name
        FROM runs
    )
)
SELECT page_id, period,
       CASE WHEN link LIKE '//%' THEN 'https:'
            WHEN link LIKE '/%' THEN regexp_extract(url, '^[^/]+//[^/?#]*')
            ELSE ''
       END || link AS workbook_url
FROM links
WHERE period IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY page_id, period ORDER BY position, length(link)) = 1
