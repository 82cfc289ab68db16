WITH months AS (
    FROM (
        SELECT period, if(direction = 'Exportação', 'export', 'import') AS flow,
               sum(tonnes::DECIMAL(28, 6))::DOUBLE AS port_tonnes
        FROM port_moves
        GROUP BY ALL
    )
    FULL JOIN (
        SELECT period, flow, sum(weight_kg::DECIMAL(28, 6))::DOUBLE / 1000 AS customs_tonnes,
               sum(fob_usd::DECIMAL(28, 6))::DOUBLE AS customs_usd
        FROM trade_rows
        GROUP BY ALL
    ) USING (period, flow)
)
SELECT this.*, this.port_tonnes / nullif(this.customs_tonnes, 0) AS tonnes_ratio,
       if(earlier.port_tonnes > 0, this.port_tonnes / earlier.port_tonnes - 1, NULL) AS port_change,
       if(earlier.customs_usd > 0, this.customs_usd / earlier.customs_usd - 1, NULL) AS usd_change,
       sign(port_change) = sign(usd_change) AS same_direction
FROM months AS this
LEFT JOIN months AS earlier ON earlier.flow = this.flow AND earlier.period + INTERVAL 1 MONTH = this.period
