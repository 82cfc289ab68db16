-- uses: port_volume_change
SELECT port_id, period, commodity,
       (dense_rank() OVER (PARTITION BY port_id, period ORDER BY coalesce(round(abs(mom), 9), 0) DESC))::INT AS mover_rank,
       tonnes, prior_tonnes, mom,
       array_to_string([
           string_split('Jan Fev Mar Abr Mai Jun Jul Ago Set Out Nov Dez', ' ')[month(shown)] || strftime(shown, '/%y')
           FOR shown IN [period - 1, period]
       ], ' → ') AS caption
FROM port_volume_change
QUALIFY mover_rank <= 10 AND tonnes IS NOT NULL
