-- What each month with a document holds in a lake that was built from all documents.
-- uses: fetched_documents, silver_port, silver_fx, silver_trade, silver_crop, published_rates, rejected_rows
WITH ready AS (
    FROM published_rates SEMI JOIN silver_port USING (period) SEMI JOIN silver_trade USING (period)
), shares AS (
    SELECT period, crop, (sum(production_kt::DECIMAL(18, 6)) OVER (PARTITION BY period, crop))::DOUBLE AS national_kt,
           if(national_kt > 0, production_kt / national_kt, 0) AS state_share
    FROM silver_crop
), stored AS (
    SELECT period, source || '_docs' AS kind, NULL::DOUBLE AS amount FROM fetched_documents
    UNION ALL SELECT period, 'port', NULL FROM silver_port
    UNION ALL SELECT period, 'fx', NULL FROM silver_fx
    UNION ALL SELECT period, 'trade', NULL FROM silver_trade
    UNION ALL SELECT period, 'crop', NULL FROM silver_crop
    UNION ALL SELECT period, 'reject', NULL FROM rejected_rows
    UNION ALL SELECT period, 'fact_port', NULL FROM silver_port JOIN ready USING (period)
    UNION ALL
    SELECT period, 'fact_trade', round_even(fob_usd * rate * 100, 0) / 100 FROM silver_trade JOIN ready USING (period)
    UNION ALL
    SELECT period, 'fact_origin', if(direction = 'Exportação', round_even(tonnes * state_share * 100, 0) / 100, NULL)
    FROM silver_port JOIN ready USING (period) JOIN crosswalk USING (commodity) JOIN shares USING (period, crop)
)
SELECT period, list(DISTINCT kind) AS kinds,
       count(*) FILTER (kind = 'port') AS port_count,
       count(*) FILTER (kind = 'fx') AS fx_count,
       count(*) FILTER (kind = 'trade') AS trade_count,
       count(*) FILTER (kind = 'crop') AS crop_count,
       count(*) FILTER (kind = 'reject') AS quarantined,
       count(*) FILTER (kind = 'fact_port') AS port_facts,
       count(*) FILTER (kind = 'fact_trade') AS trade_facts,
       count(*) FILTER (kind = 'fact_origin') AS origin_facts,
       sum(amount) FILTER (kind = 'fact_trade') AS fob_brl,
       sum(amount) FILTER (kind = 'fact_origin') AS est_tonnes
FROM stored
GROUP BY period
