-- uses: production_share
WITH exports AS (
    FROM port_moves JOIN (SELECT DISTINCT * FROM crosswalk) USING (commodity) WHERE direction = 'Exportação'
), matched AS (
    SELECT exports.*, surveys.period AS survey_period
    FROM exports
    ASOF JOIN (SELECT DISTINCT crop, period FROM production_share WHERE national_kt > 0) AS surveys
      ON exports.crop = surveys.crop AND exports.period >= surveys.period
)
SELECT port_id, year(matched.period)::INT AS year, matched.crop, state, sum(tonnes * state_share) AS est_tonnes,
       coalesce(sum(tonnes * state_share) FILTER (survey_period < matched.period), 0) AS carried_tonnes
FROM matched JOIN production_share AS shares ON shares.crop = matched.crop AND shares.period = survey_period
GROUP BY ALL
