-- The records of the files that have no malformed record.
SELECT * FROM {export_records} AS records ANTI JOIN {malformed_export_records} AS bad USING (ledger_key)
