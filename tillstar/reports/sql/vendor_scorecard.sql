WITH quarters AS (
    SELECT year(date_key)::INTEGER AS year, quarter(date_key)::INTEGER AS quarter, vendor_key, vendor_name,
           count(DISTINCT item_id) AS item_count, count(DISTINCT order_id) AS order_count,
           sum(qty)::BIGINT AS units_sold, sum(net_price) AS net_revenue, sum(margin_amount) AS total_margin
    FROM {counted_sales} AS sales JOIN {dim_vendor} AS vendors USING (vendor_key)
    GROUP BY ALL
)
SELECT *, round(total_margin::DOUBLE / nullif(net_revenue, 0)::DOUBLE * 10000) / 10000 AS blended_margin_pct,
       (rank() OVER (PARTITION BY year, quarter ORDER BY total_margin DESC NULLS LAST))::INTEGER AS margin_rank
FROM quarters
