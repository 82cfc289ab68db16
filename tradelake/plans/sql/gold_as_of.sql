-- Every cut-off is built on its own, from the batches fetched before it.
-- uses: fetched_documents, judged_batches, validate_port_rows, checked_fx, checked_trade, checked_crop
WITH cut_offs AS (
    SELECT noon, noon::DATE AS as_of
    FROM (
        SELECT min(fetched_at) AS earliest, max(fetched_at) AS latest,
               unnest(generate_series(date_trunc('month', earliest), latest + INTERVAL 2 MONTH, INTERVAL 1 MONTH))
                   + INTERVAL '14 days 12 hours' AS noon
        FROM fetched_documents
    )
    WHERE noon > earliest AND noon - INTERVAL 1 MONTH <= latest
), known AS (
    SELECT as_of, source, unnest(arg_max(doc_ids, (fetched_at, batch_id))) AS doc_id
    FROM judged_batches JOIN cut_offs ON fetched_at < noon
    WHERE verdict = 'passed' AND period >= DATE '2019-01-01'
    GROUP BY as_of, source, period, port_id
), moves AS (
    FROM validate_port_rows JOIN known USING (doc_id) WHERE source = 'port' AND valid
), ports AS (
    SELECT as_of, period, count(DISTINCT port_id) AS ports,
           round_even(sum(tonnes::DECIMAL(18, 6))::DECIMAL(18, 6)::DOUBLE * 100, 0) / 100 AS port_tonnes
    FROM moves GROUP BY ALL
), rates AS (
    SELECT as_of, period, sum(sell::DECIMAL(18, 4))::DOUBLE / count(*) AS rate
    FROM checked_fx JOIN known USING (doc_id) WHERE source = 'fx' AND error_field IS NULL GROUP BY ALL
), balances AS (
    SELECT as_of, period, round_even(rate * 10000, 0) / 10000 AS fx_sell,
           round(sum(if(flow = 'export', 1, -1) * fob_usd::DECIMAL(28, 6)), 2)::DOUBLE AS balance_usd,
           sum(if(flow = 'export', 1, -1) * round_even(fob_usd * rate * 100, 0)) / 100 AS balance_brl
    FROM checked_trade JOIN known USING (doc_id) JOIN rates USING (as_of, period)
    WHERE source = 'trade' AND error_field IS NULL GROUP BY ALL
), shares AS (
    SELECT as_of, period, crop,
           (sum(production_kt::DECIMAL(18, 6)) OVER (PARTITION BY as_of, period, crop))::DOUBLE AS national_kt,
           if(national_kt > 0, production_kt / national_kt, 0) AS state_share
    FROM checked_crop JOIN known USING (doc_id) WHERE source = 'crop' AND production_kt IS NOT NULL
), estimates AS (
    SELECT as_of, period, sum(round_even(tonnes * state_share * 100, 0)) / 100 AS est_tonnes
    FROM moves JOIN crosswalk USING (commodity) JOIN shares USING (as_of, period, crop)
    WHERE direction = 'Exportação' GROUP BY ALL
)
FROM ports JOIN balances USING (as_of, period) LEFT JOIN estimates USING (as_of, period)
