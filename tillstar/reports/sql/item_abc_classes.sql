WITH items AS (
    SELECT item_id, sum(net_price) AS net_revenue
    FROM {counted_sales} WHERE item_id IS NOT NULL GROUP BY item_id HAVING net_revenue > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank, sum(net_revenue) OVER best_first AS so_far,
           sum(net_revenue) OVER () AS total
    FROM items
    WINDOW best_first AS (ORDER BY net_revenue DESC, item_id)
)
SELECT item_id, net_revenue, revenue_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN 5 * (so_far - net_revenue) < 4 * total THEN 'A'
            WHEN 20 * (so_far - net_revenue) < 19 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
