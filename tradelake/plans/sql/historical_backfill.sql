-- uses: lake_months
WITH months AS (
    SELECT * REPLACE (coalesce(kinds, []) AS kinds)
    FROM (
        SELECT unnest(
            generate_series(greatest(min(period), DATE '2019-01-01'), max(period), INTERVAL 1 MONTH))::DATE AS period
        FROM lake_months
    )
    LEFT JOIN lake_months USING (period)
)
SELECT period,
       list_sort(
           [name || '_bronze' FOR name IN ['port', 'fx', 'trade'] IF NOT list_contains(kinds, name || '_docs')]
           || [name || '_silver' FOR name IN ['port', 'fx', 'trade', 'crop']
               IF list_contains(kinds, name || '_docs') AND NOT list_contains(kinds, name)]
           || if(list_contains(kinds, 'fact_port'), [], ['gold'])
       ) AS failed_stages,
       len(failed_stages) = 0 AS ok, coalesce(port_facts, 0) AS port_facts, coalesce(trade_facts, 0) AS trade_facts,
       coalesce(origin_facts, 0) AS origin_facts, fob_brl, est_tonnes
FROM months
