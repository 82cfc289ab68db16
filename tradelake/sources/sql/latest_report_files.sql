WITH named AS (
    SELECT *, regexp_extract(path, '^(.*)/', 1) AS folder,
           regexp_extract(split_part(path, '/', -1),
                          '_([0-9]{4})_(jan|fev|mar|abr|mai|jun|jul|ago|set|out|nov|dez)_id_(.*)\.pdf$',
                          ['year', 'month', 'id']) AS parts
    FROM binary_files
)
SELECT folder,
       make_date(parts.year::INT, list_position(
           ['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez'], parts.month), 1) AS period,
       path, parts.id AS report_id, octet_length(content) AS size_bytes,
       count(*) OVER (PARTITION BY folder, period) AS editions
FROM named
WHERE parts.year <> ''
QUALIFY row_number() OVER (PARTITION BY folder, period ORDER BY modified_at DESC, path DESC) = 1
