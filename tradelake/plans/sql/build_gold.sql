-- uses: gold_port_fact, gold_trade_fact, gold_origin_fact
SELECT period, bool_or(kind = 'port') AS has_port, bool_or(kind = 'fx') AS has_fx,
       bool_or(kind = 'trade') AS has_trade, bool_or(kind = 'crop') AS has_crop,
       CASE WHEN NOT (has_port AND has_fx AND has_trade) THEN 'aborted'
            WHEN has_crop THEN 'built'
            ELSE 'built_without_origin'
       END AS status,
       count(*) FILTER (kind = 'fact_port') AS port_facts, count(*) FILTER (kind = 'fact_trade') AS trade_facts,
       count(*) FILTER (kind = 'fact_origin') AS origin_facts
FROM (
    SELECT period, 'port' AS kind FROM port_moves
    UNION ALL SELECT period, 'fx' FROM fx_quotes
    UNION ALL SELECT period, 'trade' FROM trade_rows
    UNION ALL SELECT period, 'crop' FROM crop_output
    UNION ALL SELECT period, 'fact_port' FROM gold_port_fact
    UNION ALL SELECT period, 'fact_trade' FROM gold_trade_fact
    UNION ALL SELECT period, 'fact_origin' FROM gold_origin_fact
)
GROUP BY period
