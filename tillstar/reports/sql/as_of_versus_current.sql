SELECT month, sales.category_group, sales.category,
       CASE WHEN today.category IS NOT NULL THEN today.category_group END AS current_group,
       CASE WHEN today.category_group IS NOT NULL THEN today.category END AS current_category,
       count(*) AS line_count, sum(net_price) AS net_revenue, sum(margin_amount) AS margin_as_of,
       sum(net_price - today.cost::DECIMAL(38, 2) * qty) AS margin_current
FROM {counted_sales} AS sales JOIN {dim_item} AS today USING (item_id)
WHERE item_history_key IS NOT NULL
GROUP BY ALL
