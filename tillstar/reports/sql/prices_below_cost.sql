SELECT history.item_id, item_name, valid_from, valid_to, price, cost,
       count(sales.item_id) AS line_item_count, coalesce(sum(net_price), 0) AS net_revenue,
       coalesce(sum(margin_amount), 0) AS total_margin
FROM {dim_item_history} AS history
LEFT JOIN {counted_sales} AS sales USING (item_history_key)
WHERE price < cost AND valid_to IS DISTINCT FROM valid_from
GROUP BY ALL
