-- uses: month_calendar, gold_trade_fact, gold_port_fact, gold_origin_fact
SELECT period, year_month, export_usd, import_usd, coalesce(partners, 0) AS partners,
       coalesce(chapters, 0) AS chapters, port_tonnes, est_tonnes
FROM month_calendar
LEFT JOIN (
    SELECT period, sum(fob_usd) FILTER (flow = 'export') AS export_usd,
           sum(fob_usd) FILTER (flow = 'import') AS import_usd, count(DISTINCT country) AS partners,
           count(DISTINCT product_code[:2]) AS chapters
    FROM gold_trade_fact
    GROUP BY ALL
) USING (period)
LEFT JOIN (SELECT period, sum(tonnes) AS port_tonnes FROM gold_port_fact GROUP BY ALL) USING (period)
LEFT JOIN (SELECT period, sum(est_tonnes) AS est_tonnes FROM gold_origin_fact GROUP BY ALL) USING (period)
