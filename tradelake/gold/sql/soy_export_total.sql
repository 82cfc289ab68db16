-- uses: gold_port_fact
SELECT commodity, sum(tonnes) AS export_tonnes, max(fx_sell) AS max_fx_sell
FROM gold_port_fact
WHERE direction = 'Exportação' AND contains(commodity, 'Soja')
GROUP BY ALL
