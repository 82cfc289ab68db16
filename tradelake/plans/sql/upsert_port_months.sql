-- uses: silver_port
SELECT port_id, period,
       CASE WHEN new_rows IS NULL THEN 'kept' WHEN old_rows IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
       coalesce(new_rows, old_rows) AS row_count, coalesce(new_tonnes, old_tonnes) AS tonnes
FROM (SELECT port_id, period, count(*) AS old_rows, sum(tonnes) AS old_tonnes FROM port_moves GROUP BY ALL)
FULL JOIN (SELECT port_id, period, count(*) AS new_rows, sum(tonnes) AS new_tonnes FROM silver_port GROUP BY ALL)
    USING (port_id, period)
