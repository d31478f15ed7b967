-- The files that a load takes, with their number of records.
SELECT ledger_key, files.source_type, file_mtime, count(record_number)::INTEGER AS row_count
FROM {pending_export_files} AS files
ANTI JOIN {malformed_export_records} AS bad USING (ledger_key)
LEFT JOIN {export_records} AS records USING (ledger_key)
WHERE status IN ('new', 'changed')
GROUP BY ALL
