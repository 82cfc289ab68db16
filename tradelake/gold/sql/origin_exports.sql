-- uses: gold_origin_fact
SELECT period, state, commodity, sum(est_tonnes) AS est_tonnes
FROM gold_origin_fact
WHERE direction = 'Exportação'
GROUP BY ALL
