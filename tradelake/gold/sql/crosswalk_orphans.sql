SELECT period, crop, count(DISTINCT commodity) AS commodities
FROM (SELECT *, unnest((SELECT list(DISTINCT period) FROM crop_output)) AS period FROM crosswalk WHERE crop IS NOT NULL)
ANTI JOIN crop_output USING (period, crop)
GROUP BY ALL
