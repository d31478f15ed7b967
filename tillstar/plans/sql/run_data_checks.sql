WITH checks (table_name, column_name, names) AS (
    VALUES ('item_snapshots', 'item_id', ['not_null']),
           ('item_snapshots', 'export_date', ['not_null']),
           ('pos_orders', 'order_id', ['not_null', 'unique']),
           ('pos_order_lines', 'item_selection_id', ['not_null', 'unique']),
           ('pos_order_lines', 'order_id', ['not_null']),
           ('stage_item_snapshots', 'item_snapshot_key', ['not_null', 'unique']),
           ('stage_item_snapshots', 'item_id', ['not_null']),
           ('stage_orders', 'order_id', ['not_null', 'unique']),
           ('stage_order_lines', 'item_selection_id', ['not_null', 'unique']),
           ('stage_order_lines', 'order_id', ['not_null', 'relationships']),
           ('dim_item_history', 'item_history_key', ['not_null', 'unique']),
           ('dim_item_history', 'item_id', ['not_null', 'version_overlap']),
           ('dim_item_history', 'valid_from', ['not_null']),
           ('dim_item', 'item_key', ['not_null', 'unique']),
           ('dim_item', 'item_id', ['not_null', 'unique']),
           ('dim_date', 'date_day', ['not_null', 'unique']),
           ('dim_vendor', 'vendor_key', ['not_null', 'unique']),
           ('dim_category', 'category_key', ['not_null', 'unique']),
           ('fact_sales', 'sales_key', ['not_null', 'unique']),
           ('fact_sales', 'item_history_key', ['not_null', 'relationships']),
           ('fact_sales', 'date_key', ['not_null', 'relationships']),
           ('fact_sales', 'net_price', ['not_null', 'negative_net_price']),
           ('fact_sales', 'margin_pct', ['margin_bounds']),
           ('daily_sales_summary', 'date_key', ['not_null'])
),
found AS (
    SELECT table_name, column_name, 'not_null' AS check_name FROM {check_not_null}
    UNION ALL SELECT table_name, column_name, 'unique' FROM {check_unique}
    UNION ALL SELECT table_name, column_name, 'relationships' FROM {check_relationships}
    UNION ALL SELECT 'fact_sales', 'margin_pct', 'margin_bounds' FROM {check_margin_bounds}
    UNION ALL SELECT 'fact_sales', 'net_price', 'negative_net_price' FROM {check_negative_net_price}
    UNION ALL SELECT 'dim_item_history', 'item_id', 'version_overlap'
              FROM (WITH history AS {dim_item_history} FROM {overlapping_versions})
)
SELECT table_name, column_name, check_name, count(found.check_name) AS failures, failures = 0 AS passed
FROM (SELECT table_name, column_name, unnest(names) AS check_name FROM checks) AS listed
LEFT JOIN found USING (table_name, column_name, check_name)
GROUP BY table_name, column_name, check_name
