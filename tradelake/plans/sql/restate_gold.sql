-- uses: silver_fx, silver_trade, silver_crop, silver_port
WITH quotes AS (
    SELECT period, buy, sell FROM silver_fx
    UNION ALL SELECT period, buy, sell FROM fx_quotes ANTI JOIN silver_fx USING (period)
), customs AS (
    SELECT 1 AS load_no, period, fob_usd FROM trade_rows
    UNION ALL SELECT 2, period, fob_usd FROM silver_trade
    UNION ALL SELECT 2, period, fob_usd FROM trade_rows ANTI JOIN silver_trade USING (period)
), moves AS (
    SELECT 1 AS load_no, period, commodity, direction, tonnes FROM port_moves
    UNION ALL SELECT 2, period, commodity, direction, tonnes FROM silver_port
    UNION ALL SELECT 2, period, commodity, direction, tonnes FROM port_moves ANTI JOIN silver_port USING (period, port_id)
), surveys AS (
    SELECT 1 AS load_no, period, crop, production_kt FROM crop_output
    UNION ALL SELECT 2, period, crop, production_kt FROM silver_crop
    UNION ALL SELECT 2, period, crop, production_kt FROM crop_output ANTI JOIN silver_crop USING (period)
), shares AS (
    SELECT *, (sum(production_kt::DECIMAL(18, 6)) OVER (PARTITION BY load_no, period, crop))::DOUBLE AS national_kt,
           if(national_kt > 0, production_kt / national_kt, 0) AS share
    FROM surveys
), ready AS (
    FROM (
        SELECT period, sum(buy::DECIMAL(18, 4))::DOUBLE / count(*) AS buy, sum(sell::DECIMAL(18, 4))::DOUBLE / count(*) AS sell
        FROM quotes GROUP BY period
    )
    JOIN (SELECT load_no, period FROM customs INTERSECT SELECT load_no, period FROM moves) USING (period)
), facts AS (
    SELECT load_no, 'port' AS fact, period, tonnes AS amount, buy, sell FROM moves JOIN ready USING (load_no, period)
    UNION ALL
    SELECT load_no, 'trade', period, round_even(fob_usd * sell * 100, 0) / 100, NULL, sell
    FROM customs JOIN ready USING (load_no, period)
    UNION ALL
    SELECT load_no, 'origin', period, if(direction = 'Exportação', round_even(tonnes * share * 100, 0) / 100, NULL), NULL, NULL
    FROM moves JOIN ready USING (load_no, period) JOIN crosswalk USING (commodity) JOIN shares USING (load_no, period, crop)
)
SELECT load_no, fact, period, count(*) AS row_count, sum(amount::DECIMAL(28, 6))::DOUBLE AS total,
       round_even(max(buy) * 10000, 0) / 10000 AS fx_buy, round_even(max(sell) * 10000, 0) / 10000 AS fx_sell
FROM facts
GROUP BY ALL
