SELECT *, if(national_kt > 0, production_kt / national_kt, 0) AS state_share
FROM (
    SELECT period, crop, state, production_kt,
           (sum(production_kt::DECIMAL(18, 6)) OVER (PARTITION BY period, crop))::DOUBLE AS national_kt
    FROM crop_output
)
