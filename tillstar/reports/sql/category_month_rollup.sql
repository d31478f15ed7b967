SELECT CASE grouping(month, category_group, category)
           WHEN 0 THEN 'category' WHEN 1 THEN 'group' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       month, category_group, category, count(*) AS line_item_count,
       count(DISTINCT order_id) AS order_count, sum(qty)::BIGINT AS units_sold,
       sum(net_price) AS net_revenue, sum(margin_amount) AS total_margin,
       round(total_margin::DOUBLE / nullif(net_revenue, 0)::DOUBLE * 10000) / 10000 AS blended_margin_pct
FROM {counted_sales}
WHERE date_key IS NOT NULL
GROUP BY ROLLUP (month, category_group, category)
HAVING line_item_count > 0
