WITH s AS {typed_snapshots}, o AS {typed_orders}, l AS {typed_lines},
counts (table_name, column_name, raw_values, kept_values) AS (
    SELECT 'stage_item_snapshots', 'export_ts', count(raw.export_date), count(export_ts) FROM s
    UNION ALL SELECT 'stage_item_snapshots', 'export_date', count(raw.export_date), count(export_date) FROM s
    UNION ALL SELECT 'stage_item_snapshots', 'price', count(raw.price), count(price) FROM s
    UNION ALL SELECT 'stage_item_snapshots', 'cost', count(raw.cost), count(cost) FROM s
    UNION ALL SELECT 'stage_item_snapshots', 'gross_margin', count(raw.gross_margin), count(gross_margin) FROM s
    UNION ALL SELECT 'stage_orders', 'export_date', count(raw.export_date), count(export_date) FROM o
    UNION ALL SELECT 'stage_orders', 'opened_at', count(raw.opened), count(opened_at) FROM o
    UNION ALL SELECT 'stage_orders', 'discount_amount', count(raw.discount_amount), count(discount_amount) FROM o
    UNION ALL SELECT 'stage_orders', 'order_total', count(raw.total), count(order_total) FROM o
    UNION ALL SELECT 'stage_orders', 'is_voided', count(raw.voided), count(is_voided) FROM o
    UNION ALL SELECT 'stage_order_lines', 'export_date', count(raw.export_date), count(export_date) FROM l
    UNION ALL SELECT 'stage_order_lines', 'sent_at', count(raw.sent_date), count(sent_at) FROM l
    UNION ALL SELECT 'stage_order_lines', 'gross_price', count(raw.gross_price), count(gross_price) FROM l
    UNION ALL SELECT 'stage_order_lines', 'discount', count(raw.discount), count(discount) FROM l
    UNION ALL SELECT 'stage_order_lines', 'net_price', count(raw.net_price), count(net_price) FROM l
    UNION ALL SELECT 'stage_order_lines', 'is_voided', count(raw.void_flag), count(is_voided) FROM l
)
SELECT table_name, column_name, raw_values, raw_values - kept_values AS lost_values FROM counts
