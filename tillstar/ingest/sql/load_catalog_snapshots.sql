SELECT * EXCLUDE (loaded_at) FROM item_snapshots
UNION ALL
SELECT * EXCLUDE (loaded_at)
FROM {landed_snapshots} AS landed SEMI JOIN {loadable_files} AS files USING (ledger_key)
