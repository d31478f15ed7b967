-- The fact, with each row's category labels and the line and item version behind it.
WITH headers AS (SELECT order_id, bool_or(is_voided) AS is_voided FROM {stage_orders} GROUP BY order_id)
SELECT md5(line.item_selection_id) AS sales_key, line.item_selection_id, line.order_id,
       line.export_date AS date_key, line.sent_at, line.item_id, item.item_history_key,
       vendor.vendor_key, label.category_key,
       line.qty, line.gross_price, line.discount, line.net_price,
       try_cast(item.cost::DECIMAL(38, 2) * line.qty AS DECIMAL(18, 2)) AS extended_cost,
       try_cast(line.net_price::DECIMAL(38, 2) - extended_cost AS DECIMAL(18, 2)) AS margin_amount,
       round(margin_amount::DOUBLE / nullif(line.net_price, 0)::DOUBLE * 10000) / 10000 AS margin_pct,
       line.is_voided OR headers.is_voided AS is_voided,
       label.category_group, label.category, line, item
FROM {typed_lines} AS line
LEFT JOIN headers USING (order_id)
LEFT JOIN {dim_item_history} AS item
       ON item.item_id = line.item_id
      AND item.valid_from <= line.export_date
      AND coalesce(item.valid_to, DATE 'infinity') > line.export_date
LEFT JOIN {dim_vendor} AS vendor ON vendor.vendor_name = item.supplier
LEFT JOIN {dim_category} AS label USING (category_group, category)
