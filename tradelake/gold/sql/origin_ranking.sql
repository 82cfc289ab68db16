-- uses: gold_origin_fact
SELECT commodity, state, state_share * 100 AS share_pct, est_tonnes,
       rank() OVER (ORDER BY est_tonnes DESC NULLS LAST) AS est_rank
FROM gold_origin_fact
ORDER BY est_rank
