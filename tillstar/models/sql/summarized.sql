-- The daily summary of a relation called sales, which the including query defines.
SELECT date_key, category_group, category,
       count(*) AS line_item_count, sum(qty)::BIGINT AS units_sold,
       sum(gross_price) AS gross_revenue, sum(discount) AS total_discount,
       sum(net_price) AS net_revenue, sum(margin_amount) AS total_margin,
       round(total_margin::DOUBLE / nullif(net_revenue, 0)::DOUBLE * 10000) / 10000 AS blended_margin_pct
FROM sales
WHERE is_voided = false
GROUP BY date_key, category_group, category
