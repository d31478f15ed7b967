-- Each raw header, and the reason to quarantine it if there is one.
SELECT raw, CASE
    WHEN order_id IS NULL THEN 'missing_id'
    WHEN export_date IS NULL THEN 'bad_date'
    WHEN row_number() OVER (
        PARTITION BY order_id, export_date IS NULL
        ORDER BY loaded_at DESC, raw.export_date DESC, raw.export_filename DESC, raw.opened DESC,
                 guest_count DESC, raw.discount_amount DESC, raw.total DESC, raw.voided DESC,
                 ledger_key DESC
    ) > 1 THEN 'superseded' END AS reason
FROM {typed_orders}
