-- Every value of every column that must be filled, with its row's ids and whether it is a key.
WITH snapshots AS {stage_item_snapshots}, history AS {dim_item_history}, items AS {dim_item},
     fact AS {fact_sales}
SELECT 'item_snapshots' AS table_name, 'item_id' AS column_name, item_id AS value, false AS is_key,
       item_id, NULL::VARCHAR AS order_id, NULL::VARCHAR AS item_selection_id
FROM item_snapshots
UNION ALL SELECT 'item_snapshots', 'export_date', export_date, false, item_id, NULL, NULL FROM item_snapshots
UNION ALL SELECT unnest(['pos_orders', 'stage_orders']), 'order_id', order_id, true, NULL, order_id, NULL
          FROM pos_orders
UNION ALL SELECT unnest(['pos_order_lines', 'stage_order_lines']), 'item_selection_id', item_selection_id, true,
                 item_id, order_id, item_selection_id FROM pos_order_lines
UNION ALL SELECT unnest(['pos_order_lines', 'stage_order_lines']), 'order_id', order_id, false,
                 item_id, order_id, item_selection_id FROM pos_order_lines
UNION ALL SELECT 'stage_item_snapshots', 'item_snapshot_key', item_snapshot_key, true, item_id, NULL, NULL
          FROM snapshots
UNION ALL SELECT 'stage_item_snapshots', 'item_id', item_id, false, item_id, NULL, NULL FROM snapshots
UNION ALL SELECT 'dim_item_history', 'item_history_key', item_history_key, true, item_id, NULL, NULL FROM history
UNION ALL SELECT 'dim_item_history', 'item_id', item_id, false, item_id, NULL, NULL FROM history
UNION ALL SELECT 'dim_item_history', 'valid_from', valid_from::VARCHAR, false, item_id, NULL, NULL FROM history
UNION ALL SELECT 'dim_item', 'item_key', item_key, true, item_id, NULL, NULL FROM items
UNION ALL SELECT 'dim_item', 'item_id', item_id, true, item_id, NULL, NULL FROM items
UNION ALL SELECT 'dim_date', 'date_day', date_day::VARCHAR, true, NULL, NULL, NULL FROM {calendar_days}
UNION ALL SELECT 'dim_vendor', 'vendor_key', vendor_key, true, NULL, NULL, NULL FROM {dim_vendor}
UNION ALL SELECT 'dim_category', 'category_key', category_key, true, NULL, NULL, NULL FROM {dim_category}
UNION ALL SELECT 'fact_sales', unnest(['sales_key', 'item_history_key', 'date_key', 'net_price']),
                 unnest([sales_key, item_history_key, date_key::VARCHAR, net_price::VARCHAR]),
                 unnest([true, false, false, false]), item_id, order_id, item_selection_id FROM fact
UNION ALL SELECT 'daily_sales_summary', 'date_key', date_key::VARCHAR, false, NULL, NULL, NULL
          FROM {daily_sales_summary}
