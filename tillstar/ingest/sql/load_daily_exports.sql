WITH landed AS (
    SELECT 'pos_order_lines' AS source_type, ledger_key, * EXCLUDE (ledger_key, loaded_at) FROM {landed_lines}
    UNION ALL BY NAME
    SELECT 'pos_orders' AS source_type, * EXCLUDE (loaded_at) FROM {landed_orders}
)
SELECT * FROM landed SEMI JOIN {loadable_files} AS files USING (ledger_key)
