WITH firsts AS (
    SELECT 'fx' AS source, min(period) AS first_period FROM fx_quotes WHERE year(period) BETWEEN 2015 AND 2020
    UNION ALL SELECT 'trade', min(period) FROM trade_rows WHERE year(period) BETWEEN 2015 AND 2020
    UNION ALL SELECT 'crop', min(period) FROM crop_output WHERE year(period) BETWEEN 2015 AND 2020
    UNION ALL SELECT 'port', min(period) FROM port_moves WHERE year(period) BETWEEN 2015 AND 2020
)
SELECT *, coalesce(first_period = common_start, false) AS limiting
FROM (SELECT *, greatest(max(first_period) OVER (), DATE '2019-01-01') AS common_start FROM firsts)
