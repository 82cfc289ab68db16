-- uses: revised_crosswalk, gold_port_fact, corrected_moves, corrected_rates, corrected_shares
WITH run_month AS (
    SELECT period FROM silver_port WHERE period = DATE '2026-05-01'
    INTERSECT SELECT period FROM silver_fx
    INTERSECT SELECT period FROM silver_trade
), moves AS (
    SELECT 'correct' AS job, period, commodity, direction, tonnes FROM gold_port_fact
    UNION ALL
    SELECT 'monthly', period, commodity, direction, tonnes FROM gold_port_fact ANTI JOIN run_month USING (period)
    UNION ALL
    SELECT 'monthly', period, commodity, direction, tonnes FROM corrected_moves SEMI JOIN run_month USING (period)
    UNION ALL
    SELECT unnest(['backfill', 'build']), period, commodity, direction, tonnes
    FROM corrected_moves SEMI JOIN corrected_rates USING (period)
)
SELECT job, period, commodity, count(*) AS row_count,
       sum(round_even(tonnes * state_share * 100, 0)) FILTER (direction = 'Exportação') / 100 AS est_tonnes
FROM moves JOIN revised_crosswalk USING (commodity) JOIN corrected_shares USING (period, crop)
GROUP BY ALL
