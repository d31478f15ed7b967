-- The ledger after a load. The time of the run is not known here, so new entries have none.
WITH entries AS {loadable_files}
SELECT *, 'kept' AS action FROM ingested_files ANTI JOIN entries USING (ledger_key)
UNION ALL
SELECT ledger_key, ledger.source_type, entries.row_count, entries.file_mtime, NULL, 'updated'
FROM ingested_files AS ledger JOIN entries USING (ledger_key)
UNION ALL
SELECT ledger_key, source_type, row_count, file_mtime, NULL, 'inserted'
FROM entries ANTI JOIN ingested_files USING (ledger_key)
