-- uses: judged_batches
SELECT source, batch_id, period, attempts, rejects, verdict, published
FROM judged_batches
