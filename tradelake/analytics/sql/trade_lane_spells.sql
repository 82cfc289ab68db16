-- uses: lane_months
WITH months AS (
    SELECT period, lag(period) OVER (ORDER BY period) AS month_before, period = max(period) OVER () AS is_latest
    FROM (SELECT DISTINCT period FROM trade_rows)
), starts AS (
    SELECT *, month_before IS DISTINCT FROM
              lag(period) OVER (PARTITION BY flow, country, product_code ORDER BY period) AS is_start
    FROM lane_months JOIN months USING (period)
    WHERE product_code IS NOT NULL
)
SELECT flow, country, product_code, min(period) AS first_period, max(period) AS last_period, count(*)::INT AS months,
       round(sum(usd), 2)::DOUBLE AS fob_usd, bool_or(is_latest) AS ongoing
FROM (SELECT *, sum(is_start::INT) OVER (PARTITION BY flow, country, product_code ORDER BY period) AS spell FROM starts)
GROUP BY flow, country, product_code, spell
