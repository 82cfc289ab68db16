-- uses: gold_port_fact, production_share
SELECT period, port_id, commodity, direction, tonnes, state, production_kt, national_kt, state_share,
       if(direction = 'Exportação', round_even(tonnes * state_share * 100, 0) / 100, NULL) AS est_tonnes
FROM gold_port_fact JOIN crosswalk USING (commodity) JOIN production_share USING (period, crop)
