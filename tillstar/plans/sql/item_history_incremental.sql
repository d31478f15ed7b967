WITH snapshots AS (FROM item_snapshots)
SELECT 1 AS run, *
FROM (WITH item_snapshots AS (FROM snapshots WHERE loaded_at < '2026-07-01') FROM {dim_item_history})
UNION ALL
SELECT 2, *
FROM (WITH item_snapshots AS (FROM snapshots WHERE loaded_at < '2026-12-01') FROM {dim_item_history})
UNION ALL
SELECT 3, * FROM {dim_item_history}
