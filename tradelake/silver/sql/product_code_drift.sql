-- uses: trade_records
SELECT period, fetched_at, flow, count(*) AS records,
       count(*) FILTER (concat(record ->> '$.coNcm', record ->> '$.co_ncm') = '') AS uncoded,
       uncoded / records AS uncoded_share
FROM trade_records
GROUP BY period, fetched_at, flow
