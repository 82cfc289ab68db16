WITH shares AS (
    SELECT year, direction, commodity, port_id, moved::DOUBLE AS tonnes,
           if(sum(moved) OVER market > 0, moved::DOUBLE / sum(moved) OVER market, NULL) AS share,
           (rank() OVER (market ORDER BY moved DESC))::INT AS place
    FROM (
        SELECT year(period)::INT AS year, direction, commodity, port_id, round(sum(tonnes::DECIMAL(28, 6)), 2) AS moved
        FROM port_moves
        GROUP BY ALL
    )
    WINDOW market AS (PARTITION BY year, direction, commodity)
)
FROM shares
LEFT JOIN (SELECT year + 1 AS year, direction, commodity, port_id, share AS prior_share FROM shares)
    USING (year, direction, commodity, port_id)
