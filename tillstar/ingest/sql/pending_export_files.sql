WITH files AS (
    SELECT file_path AS ledger_key,
           CASE string_split(file_path, '/')[-1]
               WHEN 'retail_items_export.csv' THEN 'item_snapshots'
               WHEN 'OrderDetails.csv' THEN 'pos_orders'
               WHEN 'ItemSelectionDetails.csv' THEN 'pos_order_lines'
           END AS source_type,
           landed.file_mtime, ledger.file_mtime AS ledger_mtime
    FROM export_files AS landed
    LEFT JOIN ingested_files AS ledger ON ledger.ledger_key = landed.file_path
)
SELECT *,
       CASE WHEN source_type IS NULL THEN 'ignored'
            WHEN ledger_mtime IS NULL THEN 'new'
            WHEN ledger_mtime = file_mtime THEN 'unchanged'
            ELSE 'changed' END AS status,
       CASE WHEN status IN ('new', 'changed') THEN row_number() OVER (
           PARTITION BY status IN ('new', 'changed')
           ORDER BY source_type <> 'item_snapshots', regexp_extract(ledger_key, '(?s)^(.*)/', 1),
                    source_type = 'pos_order_lines', ledger_key
       ) END AS load_order
FROM files
