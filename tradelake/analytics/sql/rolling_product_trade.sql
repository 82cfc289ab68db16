-- uses: lane_months
SELECT flow, country, product_code, period, round(usd, 2)::DOUBLE AS month_usd,
       round(sum(usd) OVER twelve_months, 2)::DOUBLE AS trailing_usd,
       (count(*) OVER twelve_months)::INT AS active_months,
       round(sum(usd) OVER this_year, 2)::DOUBLE AS ytd_usd
FROM lane_months
WINDOW twelve_months AS (PARTITION BY flow, country, product_code ORDER BY period RANGE INTERVAL 11 MONTH PRECEDING),
       this_year AS (PARTITION BY flow, country, product_code, year(period) ORDER BY period)
