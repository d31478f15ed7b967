WITH loaded AS {loadable_files},
pending AS (SELECT * FROM {pending_export_files} WHERE status IN ('new', 'changed')),
first_run AS (
    SELECT name AS source_type,
           (SELECT count(*) FROM loaded WHERE loaded.source_type = name) AS files,
           (SELECT count(*) FROM pending WHERE pending.source_type = name) AS offered,
           (SELECT coalesce(sum(row_count), 0)::BIGINT FROM loaded WHERE loaded.source_type = name) AS added,
           (SELECT count(*) FROM {raw_rows} AS raw WHERE raw.source_type = name) AS held
    FROM (VALUES ('item_snapshots'), ('pos_orders'), ('pos_order_lines')) AS feeds (name)
)
SELECT 1 AS run, source_type, files AS files_loaded, offered - files AS files_rejected,
       added AS rows_loaded, held + added AS total_rows
FROM first_run
UNION ALL
SELECT 2, source_type, 0, offered - files, 0, held + added FROM first_run
