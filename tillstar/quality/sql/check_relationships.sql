WITH fact AS {fact_sales}
SELECT 'stage_order_lines' AS table_name, 'order_id' AS column_name, order_id AS value, item_selection_id
FROM pos_order_lines ANTI JOIN pos_orders USING (order_id)
WHERE order_id IS NOT NULL
UNION ALL
SELECT 'fact_sales', 'item_history_key', item_history_key, item_selection_id
FROM fact ANTI JOIN {dim_item_history} AS history USING (item_history_key)
WHERE item_history_key IS NOT NULL
UNION ALL
SELECT 'fact_sales', 'date_key', date_key::VARCHAR, item_selection_id
FROM fact ANTI JOIN {calendar_days} AS days ON date_day::DATE = date_key
WHERE date_key IS NOT NULL
