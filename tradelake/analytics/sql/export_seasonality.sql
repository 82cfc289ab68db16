SELECT *, if(avg(mean_tonnes) OVER commodities > 0, mean_tonnes / avg(mean_tonnes) OVER commodities, NULL) AS season_index
FROM (
    SELECT commodity, month(period)::INT AS month_no, count(DISTINCT period)::INT AS years,
           sum(tonnes::DECIMAL(28, 6))::DOUBLE / count(DISTINCT period) AS mean_tonnes
    FROM port_moves
    WHERE direction = 'Exportação'
    GROUP BY ALL
)
WINDOW commodities AS (PARTITION BY commodity)
