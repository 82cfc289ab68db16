-- uses: gold_trade_fact, gold_port_fact, gold_origin_fact
-- uses: trade_monthly_summary, country_rank, trade_by_chapter, origin_exports
SELECT relation, year(period)::INT AS year, if(relation LIKE 'fact%', 'table', 'view') AS kind, count(*) AS row_count,
       sum(amount) AS total
FROM (
    SELECT 'fact_trade' AS relation, period, fob_usd AS amount FROM gold_trade_fact
    UNION ALL SELECT 'fact_port', period, tonnes FROM gold_port_fact
    UNION ALL SELECT 'fact_origin', period, est_tonnes FROM gold_origin_fact
    UNION ALL SELECT 'trade_monthly_summary', period, fob_usd FROM trade_monthly_summary
    UNION ALL SELECT 'country_rank', period, fob_usd FROM country_rank
    UNION ALL SELECT 'trade_by_chapter', period, fob_usd FROM trade_by_chapter
    UNION ALL SELECT 'origin_exports', period, est_tonnes FROM origin_exports
)
GROUP BY ALL
