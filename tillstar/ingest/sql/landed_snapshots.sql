-- The rows of all sound catalog files, in the shape of the raw table.
SELECT f[1] AS item_id, f[2] AS export_date, f[3] AS export_filename, f[4] AS name,
       f[5] AS category_group, f[6] AS category, f[7] AS supplier, f[8]::DOUBLE AS price,
       f[9]::DOUBLE AS cost, f[10]::DOUBLE AS gross_margin, f[11] AS barcode,
       ledger_key, NULL::TIMESTAMP AS loaded_at
FROM {sound_records}
WHERE source_type = 'item_snapshots'
