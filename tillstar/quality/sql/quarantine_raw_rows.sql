SELECT * FROM (
    SELECT 'item_snapshots' AS source_type, raw.item_id AS record_id, raw.export_date, raw.ledger_key,
           raw.loaded_at, reason
    FROM {judged_snapshots}
    UNION ALL
    SELECT 'pos_orders', raw.order_id, raw.export_date, raw.ledger_key, raw.loaded_at, reason
    FROM {judged_orders}
    UNION ALL
    SELECT 'pos_order_lines', raw.item_selection_id, raw.export_date, raw.ledger_key, raw.loaded_at, reason
    FROM {judged_lines}
)
WHERE reason IS NOT NULL
