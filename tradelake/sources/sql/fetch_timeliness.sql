-- uses: fetched_documents
SELECT source, target_period,
       strftime(target_period, '%m-%d-%Y') AS request_from,
       strftime(last_day(target_period), '%m-%d-%Y') AS request_to,
       strftime(target_period, '%Y-%m') AS month_key,
       count(*) FILTER (period = target_period) AS on_time,
       count(*) FILTER (period < target_period) AS late,
       count(*) FILTER (period > target_period) AS early,
       greatest(max(date_diff('month', period, target_period)), 0)::INT AS max_months_late
FROM (
    SELECT *, (date_trunc('month', fetched_at) - to_months(if(day(fetched_at) <= 15, 2, 1)))::DATE AS target_period
    FROM fetched_documents
)
GROUP BY source, target_period
