WITH files AS {loadable_files},
landed AS (
    WITH item_snapshots AS {landed_snapshots}, pos_orders AS {landed_orders}, pos_order_lines AS {landed_lines}
    SELECT * FROM {raw_rows}
),
reloaded AS (
    SELECT * FROM {raw_rows} AS raw ANTI JOIN files USING (source_type, ledger_key)
    UNION ALL
    SELECT * FROM landed SEMI JOIN files USING (ledger_key)
)
SELECT source_type, ledger_key, count(*) AS row_count, count(DISTINCT record_id) AS id_count,
       sum(try_cast(amount::VARCHAR AS DECIMAL(10, 2))) AS amount
FROM reloaded
GROUP BY source_type, ledger_key
