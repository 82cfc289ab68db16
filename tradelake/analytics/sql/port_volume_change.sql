-- uses: gold_port_fact
WITH series AS (
    SELECT port_id, commodity, period, round(sum(tonnes::DECIMAL(28, 6)), 2)::DOUBLE AS tonnes
    FROM gold_port_fact
    GROUP BY ALL
)
SELECT *, (coalesce(tonnes, 0) - prior_tonnes) / nullif(prior_tonnes, 0) AS mom
FROM series
FULL JOIN (SELECT port_id, commodity, (period + INTERVAL 1 MONTH)::DATE AS period, tonnes AS prior_tonnes FROM series)
    USING (port_id, commodity, period)
WHERE period <= (SELECT max(period) FROM series)
