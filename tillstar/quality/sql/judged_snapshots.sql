-- Each raw catalog row, and the reason to quarantine it if there is one.
SELECT raw, CASE
    WHEN item_id IS NULL THEN 'missing_id'
    WHEN export_date IS NULL THEN 'bad_date'
    WHEN row_number() OVER (
        PARTITION BY item_id, export_date
        ORDER BY loaded_at DESC, raw.export_date DESC, export_filename DESC, item_name DESC,
                 category_group DESC, category DESC, supplier DESC, raw.price DESC, raw.cost DESC,
                 raw.gross_margin DESC, barcode DESC, ledger_key DESC
    ) > 1 THEN 'superseded' END AS reason
FROM {typed_snapshots}
