WITH items AS (
    SELECT month, category_group, category, item_id, coalesce(sum(qty), 0)::BIGINT AS units_sold,
           coalesce(sum(net_price), 0) AS net_revenue
    FROM {counted_sales} WHERE category IS NOT NULL GROUP BY ALL
)
SELECT month, category_group, category,
       (row_number() OVER (
           PARTITION BY month, category_group, category ORDER BY net_revenue DESC, item_id
       ))::INTEGER AS position,
       item_id, item_name, units_sold, net_revenue
FROM items LEFT JOIN (SELECT item_id, item_name FROM {dim_item}) AS names USING (item_id)
QUALIFY position <= 5
