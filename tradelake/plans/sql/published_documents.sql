-- The documents of the batches in force.
-- uses: judged_batches
SELECT source, unnest(doc_ids) AS doc_id
FROM judged_batches
WHERE published
