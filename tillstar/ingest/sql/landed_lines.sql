-- The rows of all sound line files, in the shape of the raw table.
SELECT f[1] AS item_selection_id, f[2] AS export_date, f[3] AS export_filename, f[4] AS order_id,
       f[5] AS sent_date, f[6] AS item_id, f[7] AS menu_item, f[8] AS sales_category,
       f[9]::DOUBLE AS gross_price, f[10]::DOUBLE AS discount, f[11]::DOUBLE AS net_price,
       f[12]::INTEGER AS qty, f[13]::INTEGER AS void_flag, ledger_key, NULL::TIMESTAMP AS loaded_at
FROM {sound_records}
WHERE source_type = 'pos_order_lines'
