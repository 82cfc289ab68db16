-- uses: gold_port_fact
SELECT port_id, period, sum(tonnes) AS total_tonnes, sum(tonnes) FILTER (direction = 'Exportação') AS export_tonnes,
       sum(tonnes) FILTER (direction = 'Importação') AS import_tonnes
FROM gold_port_fact
GROUP BY ALL
