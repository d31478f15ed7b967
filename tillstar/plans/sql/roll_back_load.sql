WITH ledger AS (FROM ingested_files), snapshots AS (FROM item_snapshots),
     all_headers AS (FROM pos_orders), lines AS (FROM pos_order_lines),
copies AS (
    SELECT table_name, content, count(*) FILTER (is_before) AS earlier,
           count(*) FILTER (NOT is_before) AS later
    FROM (
        SELECT *, true AS is_before FROM {warehouse_rows}
        UNION ALL
        SELECT *, false FROM (
            WITH ingested_files AS (FROM ledger WHERE ingested_at::DATE IS DISTINCT FROM '2026-12-02'),
                 item_snapshots AS (FROM snapshots WHERE loaded_at::DATE <> '2026-12-02'),
                 pos_orders AS (FROM all_headers WHERE loaded_at::DATE <> '2026-12-02'),
                 pos_order_lines AS (FROM lines WHERE loaded_at::DATE <> '2026-12-02')
            FROM {warehouse_rows}
        )
    )
    GROUP BY ALL
)
SELECT table_name, sum(earlier)::BIGINT AS rows_before, sum(later)::BIGINT AS rows_after,
       sum(greatest(earlier - later, 0))::BIGINT AS rows_removed,
       sum(greatest(later - earlier, 0))::BIGINT AS rows_added
FROM copies
GROUP BY table_name
