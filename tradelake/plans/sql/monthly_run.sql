-- uses: lake_months
WITH runs AS (
    SELECT run_date, period,
           [coalesce(port_count, 0), coalesce(fx_count, 0), coalesce(trade_count, 0), crop_count,
            port_facts + trade_facts + origin_facts] AS counts,
           list_position(counts[:3], 0) AS failed_at
    FROM (
        SELECT run_date, (date_trunc('month', run_date) - to_months(if(day(run_date) <= 15, 2, 1)))::DATE AS period
        FROM (SELECT unnest([DATE '2026-04-15', DATE '2026-06-15', DATE '2026-06-20']) AS run_date)
    )
    LEFT JOIN lake_months USING (period)
)
SELECT run_date, ['port', 'fx', 'trade', 'crop', 'gold'][step] AS stage, period,
       CASE WHEN step > failed_at THEN 'not_run'
            WHEN step = failed_at THEN 'failed'
            WHEN counts[step] = 0 THEN 'skipped'
            ELSE 'ok'
       END AS status,
       if(status = 'ok', counts[step], 0) AS row_count, if(failed_at IS NULL, 200, 500) AS status_code
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM runs)
