-- uses: judged_batches
WITH expected AS (
    SELECT source, port_id,
           unnest(generate_series(min(period), (SELECT max(period) FROM judged_batches), INTERVAL 1 MONTH))::DATE AS month
    FROM judged_batches
    GROUP BY source, port_id
)
SELECT expected.source, expected.port_id, month AS period,
       coalesce(last(verdict ORDER BY fetched_at, batch_id), 'never_fetched') AS reason, count(batch_id) AS editions,
       strftime(month, '%m-%d-%Y') AS request_from, strftime(last_day(month), '%m-%d-%Y') AS request_to,
       strftime(month, '%Y-%m') AS month_key
FROM expected
LEFT JOIN judged_batches AS batches
  ON batches.source = expected.source AND batches.period = month AND batches.port_id IS NOT DISTINCT FROM expected.port_id
GROUP BY expected.source, expected.port_id, month
HAVING bool_or(published) IS NOT TRUE
