-- uses: month_selections, gold_port_fact
WITH sums AS (
    SELECT selection, port_id, commodity,
           round(sum(tonnes::DECIMAL(28, 6)) FILTER (moved.period = selected.period), 2)::DOUBLE AS now,
           round(sum(tonnes::DECIMAL(28, 6)) FILTER (moved.period < selected.period), 2)::DOUBLE AS prior_tonnes,
           (coalesce(now, 0) - prior_tonnes) / nullif(prior_tonnes, 0) AS mom
    FROM month_selections AS selected
    JOIN gold_port_fact AS moved ON moved.period BETWEEN selected.period - INTERVAL 1 MONTH AND selected.period
    GROUP BY selection, port_id, commodity
)
SELECT selection, port_id, commodity, now AS tonnes, prior_tonnes, mom,
       if(now IS NULL, NULL, dense_rank() OVER movers)::INT AS mover_rank,
       array_to_string([
           string_split('Jan Fev Mar Abr Mai Jun Jul Ago Set Out Nov Dez', ' ')[month(shown)] || strftime(shown, '/%y')
           FOR shown IN [latest - 1, latest]
       ], ' → ') AS caption
FROM sums JOIN (SELECT selection, max(period) AS latest FROM month_selections GROUP BY selection) USING (selection)
WINDOW movers AS (PARTITION BY selection, port_id ORDER BY coalesce(round(abs(mom), 9), 0) DESC)
