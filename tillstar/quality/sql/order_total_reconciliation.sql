WITH headers AS (
    SELECT order_id, count(*) AS n, sum(order_total) AS total, sum(discount_amount) AS discount
    FROM {stage_orders} GROUP BY order_id
),
lines AS (
    SELECT order_id, count(*) AS n, sum(net_price) AS total, sum(discount) AS discount
    FROM {stage_order_lines} GROUP BY order_id
)
SELECT order_id, coalesce(headers.n, 0) AS header_count, coalesce(lines.n, 0) AS line_count,
       coalesce(headers.total, 0) AS header_total, coalesce(lines.total, 0) AS line_total,
       coalesce(headers.discount, 0) AS header_discount, coalesce(lines.discount, 0) AS line_discount,
       CASE WHEN header_count = 0 THEN 'no_header' WHEN line_count = 0 THEN 'no_lines'
            WHEN header_total <> line_total THEN 'total_differs'
            WHEN header_discount <> line_discount THEN 'discount_differs' END AS status
FROM headers FULL JOIN lines USING (order_id)
WHERE order_id IS NOT NULL AND status IS NOT NULL
