WITH baskets AS (
    SELECT order_id, min(sent_at) AS started, coalesce(sum(qty), 0) AS units, coalesce(sum(net_price), 0) AS value
    FROM {counted_sales} GROUP BY order_id
),
parties AS (SELECT order_id, coalesce(max(guest_count), 0) AS guests FROM pos_orders GROUP BY order_id)
SELECT dayname(started) AS day_name, hour(started)::INTEGER AS hour, count(*) AS basket_count,
       sum(guests)::BIGINT AS guest_count, sum(units)::BIGINT AS units_sold, sum(value) AS net_revenue,
       median(value::DOUBLE) AS median_basket
FROM baskets JOIN parties USING (order_id)
WHERE started IS NOT NULL
GROUP BY ALL
