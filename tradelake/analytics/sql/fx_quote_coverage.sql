WITH marked AS (
    SELECT *, quote_date BETWEEN period AND last_day(period) AS is_own,
           1 / count(*) OVER (PARTITION BY period, quote_date) AS weight
    FROM fx_quotes
)
SELECT period, len([step FOR step IN range(day(last_day(period))) IF isodow(period + step::INT) <= 5])::INT AS weekdays,
       (count(DISTINCT quote_date) FILTER (is_own AND isodow(quote_date) <= 5))::INT AS quoted_weekdays,
       count(*) FILTER (is_own) - count(DISTINCT quote_date) FILTER (is_own) AS repeated_quotes,
       count(*) FILTER (NOT is_own) AS stray_quotes, avg(sell) AS mean_sell,
       sum(sell * weight) FILTER (is_own) / sum(weight) FILTER (is_own) AS daily_sell,
       mean_sell / daily_sell - 1 AS rate_bias
FROM marked
GROUP BY period
