SELECT * EXCLUDE (ledger_key, loaded_at, raw) FROM {typed_snapshots}
