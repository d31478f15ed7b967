WITH weeks AS (
    SELECT date_trunc('week', date_key)::DATE AS week_start, category_group, category,
           coalesce(sum(net_price), 0) AS net_revenue
    FROM {counted_sales} WHERE date_key IS NOT NULL GROUP BY ALL
)
SELECT this.*, week.net_revenue AS prior_week_revenue, year.net_revenue AS prior_year_revenue,
       (this.net_revenue - week.net_revenue)::DOUBLE / nullif(abs(week.net_revenue), 0) AS week_growth,
       (this.net_revenue - year.net_revenue)::DOUBLE / nullif(abs(year.net_revenue), 0) AS year_growth
FROM weeks AS this
LEFT JOIN weeks AS week ON week.week_start = this.week_start - 7
      AND (week.category_group, week.category) IS NOT DISTINCT FROM (this.category_group, this.category)
LEFT JOIN weeks AS year ON year.week_start = this.week_start - 364
      AND (year.category_group, year.category) IS NOT DISTINCT FROM (this.category_group, this.category)
