WITH found AS (
    SELECT source_type, ledger_key, count(*) AS all_rows, count(DISTINCT loaded_at) AS loads,
           count(*) FILTER (loaded_at = last_load) AS last_rows
    FROM (SELECT *, max(loaded_at) OVER (PARTITION BY source_type, ledger_key) AS last_load FROM {raw_rows})
    GROUP BY ALL
)
SELECT source_type, ledger_key, row_count::BIGINT AS ledger_rows, coalesce(all_rows, 0) AS raw_rows,
       coalesce(loads, 0) AS load_count, coalesce(last_rows, 0) AS latest_rows,
       CASE WHEN row_count IS NULL THEN 'unrecorded' WHEN raw_rows = row_count THEN 'ok'
            WHEN raw_rows > row_count THEN 'surplus' ELSE 'short' END AS status
FROM ingested_files FULL JOIN found USING (source_type, ledger_key)
