-- uses: rejected_rows
SELECT source, field, regexp_replace(raw_value, '[0-9]+', '9', 'g') AS shape, count(*) AS rejects,
       count(DISTINCT doc_id) AS documents, min(period) AS first_period, max(period) AS last_period,
       min(raw_value) AS example, count(*) / sum(count(*)) OVER (PARTITION BY source) AS source_share
FROM rejected_rows
GROUP BY source, field, shape
