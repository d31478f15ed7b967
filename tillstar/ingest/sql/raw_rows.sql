-- What the three raw tables have in common.
SELECT 'item_snapshots' AS source_type, item_id AS record_id, price AS amount, ledger_key, loaded_at
FROM item_snapshots
UNION ALL SELECT 'pos_orders', order_id, total, ledger_key, loaded_at FROM pos_orders
UNION ALL SELECT 'pos_order_lines', item_selection_id, net_price, ledger_key, loaded_at FROM pos_order_lines
