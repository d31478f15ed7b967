-- The rows of all sound header files, in the shape of the raw table.
SELECT f[1] AS order_id, f[2] AS export_date, f[3] AS export_filename, f[4] AS opened,
       f[5]::INTEGER AS guest_count, f[6]::DOUBLE AS discount_amount, f[7]::DOUBLE AS total,
       f[8]::INTEGER AS voided, ledger_key, NULL::TIMESTAMP AS loaded_at
FROM {sound_records}
WHERE source_type = 'pos_orders'
