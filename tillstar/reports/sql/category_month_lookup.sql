WITH sales AS {labelled_sales}
SELECT date_key, line_item_count, units_sold, net_revenue, total_margin, blended_margin_pct
FROM {summarized}
WHERE category_group = 'Pantry' AND category = 'Tea & Coffee'
  AND date_trunc('month', date_key) = (SELECT date_trunc('month', max(date_key)) - INTERVAL 1 MONTH FROM sales)
