SELECT port_id, period, port_loaded_at, trade_loaded_at,
       CASE WHEN trade_loaded_at IS NULL THEN 'waiting_trade'
            WHEN period NOT IN (SELECT period FROM fx_quotes) THEN 'waiting_fx'
            ELSE 'ready'
       END AS status,
       if(trade_loaded_at IS NOT NULL AND period IN (SELECT period FROM fx_quotes),
          greatest(port_loaded_at, trade_loaded_at), NULL) AS ready_at
FROM (SELECT port_id, period, min(loaded_at) AS port_loaded_at FROM port_moves GROUP BY ALL)
LEFT JOIN (SELECT period, min(loaded_at) AS trade_loaded_at FROM trade_rows GROUP BY ALL) USING (period)
