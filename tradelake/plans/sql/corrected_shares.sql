-- Each state's share of its crop, with every published survey in place of its month.
-- uses: silver_crop
SELECT *, (sum(production_kt::DECIMAL(18, 6)) OVER (PARTITION BY period, crop))::DOUBLE AS national_kt,
       if(national_kt > 0, production_kt / national_kt, 0) AS state_share
FROM (
    SELECT period, crop, state, production_kt FROM silver_crop
    UNION ALL SELECT period, crop, state, production_kt FROM crop_output ANTI JOIN silver_crop USING (period)
)
