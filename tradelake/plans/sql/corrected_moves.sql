-- The port history, with every published report in place of its port's month.
-- uses: silver_port
SELECT period, port_id, commodity, direction, tonnes FROM silver_port
UNION ALL
SELECT period, port_id, commodity, direction, tonnes FROM port_moves ANTI JOIN silver_port USING (period, port_id)
