WITH days AS (SELECT date_day::DATE AS date_key, is_weekend FROM {calendar_days}),
summary AS (FROM {daily_sales_summary} AS summary SEMI JOIN days USING (date_key))
SELECT days.date_key, category_group, category, is_weekend,
       coalesce(sum(summary.net_revenue) FILTER (summary.date_key = days.date_key), 0) AS net_revenue,
       coalesce(sum(summary.net_revenue) FILTER (days.date_key - summary.date_key BETWEEN 0 AND 6), 0) AS revenue_7d,
       coalesce(sum(summary.net_revenue) FILTER (days.date_key - summary.date_key BETWEEN 0 AND 27), 0) AS revenue_28d,
       coalesce(sum(summary.net_revenue) FILTER (
           days.date_key - summary.date_key BETWEEN 0 AND day(days.date_key) - 1
       ), 0) AS month_to_date
FROM days, summary
GROUP BY ALL
