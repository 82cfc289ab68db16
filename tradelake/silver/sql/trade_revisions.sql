-- uses: checked_trade
WITH totals AS (
    SELECT period, fetched_at, {flow: flow, country: country, product_code: coalesce(concm, co_ncm, ncm)} AS item,
           sum(fob_usd::DECIMAL(28, 6)) AS usd, sum(weight_kg::DECIMAL(28, 6)) AS kg,
           dense_rank() OVER (PARTITION BY period ORDER BY fetched_at) AS edition
    FROM checked_trade
    WHERE error_field IS NULL
    GROUP BY period, fetched_at, item
), compared AS (
    FROM (SELECT period, edition + 1 AS edition, item, usd AS old_usd, kg AS old_kg FROM totals)
    FULL JOIN (SELECT period, edition, item, usd AS new_usd, kg AS new_kg FROM totals) USING (period, edition, item)
)
SELECT period, fetched_at, item.*,
       CASE WHEN old_usd IS NULL THEN 'added' WHEN new_usd IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_usd::DOUBLE AS old_usd, new_usd::DOUBLE AS new_usd, old_kg::DOUBLE AS old_kg, new_kg::DOUBLE AS new_kg
FROM compared JOIN (SELECT DISTINCT period, edition, fetched_at FROM totals WHERE edition > 1) USING (period, edition)
WHERE coalesce(abs(new_usd - old_usd) > 0.005 OR abs(new_kg - old_kg) > 0.005, true)
