-- uses: origin_exports
SELECT *, state || chr(10) || round(share * 100)::BIGINT || '%' AS label
FROM (
    SELECT year, commodity, state, tonnes::DOUBLE AS est_tonnes,
           coalesce(tonnes::DOUBLE / nullif(sum(tonnes) OVER (PARTITION BY year, commodity), 0), 0) AS share
    FROM (
        SELECT year(period)::INT AS year, commodity, state, sum(est_tonnes::DECIMAL(28, 2)) AS tonnes
        FROM origin_exports
        GROUP BY ALL
    )
)
