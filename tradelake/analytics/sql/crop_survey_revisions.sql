SELECT *, lag(period) OVER harvest AS previous_period, production_kt - lag(production_kt) OVER harvest AS revision_kt,
       production_kt / nullif(first(production_kt) OVER harvest, 0) - 1 AS since_first
FROM (
    SELECT crop, state, period, (year(period) - (month(period) <= 6)::INT)::INT AS crop_year,
           sum(production_kt::DECIMAL(18, 6))::DOUBLE AS production_kt
    FROM crop_output
    GROUP BY ALL
)
WINDOW harvest AS (PARTITION BY crop, state, crop_year ORDER BY period)
