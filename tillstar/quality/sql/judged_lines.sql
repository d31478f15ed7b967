-- Each raw line, and the reason to quarantine it if there is one.
SELECT raw, CASE
    WHEN item_selection_id IS NULL OR order_id IS NULL THEN 'missing_id'
    WHEN export_date IS NULL THEN 'bad_date'
    WHEN row_number() OVER (
        PARTITION BY item_selection_id, order_id IS NULL, export_date IS NULL
        ORDER BY loaded_at DESC, raw.export_date DESC, raw.export_filename DESC, order_id DESC,
                 raw.sent_date DESC, item_id DESC, raw.menu_item DESC, sales_category DESC,
                 raw.gross_price DESC, raw.discount DESC, raw.net_price DESC, qty DESC,
                 raw.void_flag DESC, ledger_key DESC
    ) > 1 THEN 'superseded'
    WHEN kept_order IS NULL THEN 'orphan' END AS reason
FROM {typed_lines} AS lines
LEFT JOIN (SELECT raw.order_id AS kept_order FROM {judged_orders} WHERE reason IS NULL) AS kept
       ON kept_order = order_id
