-- uses: gold_port_fact, gold_origin_fact, production_share
WITH entries AS (
    SELECT period, commodity, count(*) FILTER (national_kt > 0) AS productive
    FROM crosswalk JOIN (SELECT DISTINCT period, crop, national_kt FROM production_share) USING (crop)
    GROUP BY ALL
)
SELECT period, commodity, export_tonnes, coalesce(allocated, 0) AS allocated_tonnes,
       CASE WHEN productive = 1 THEN 'allocated'
            WHEN productive > 1 THEN 'multiplied'
            WHEN productive = 0 THEN 'zero_production'
            WHEN commodity IN (SELECT commodity FROM crosswalk WHERE crop IS NOT NULL) THEN 'no_survey'
            ELSE 'unmapped'
       END AS status
FROM (
    SELECT period, commodity, sum(tonnes) AS export_tonnes FROM gold_port_fact WHERE direction = 'Exportação' GROUP BY ALL
)
LEFT JOIN (SELECT period, commodity, sum(est_tonnes) AS allocated FROM gold_origin_fact GROUP BY ALL)
    USING (period, commodity)
LEFT JOIN entries USING (period, commodity)
