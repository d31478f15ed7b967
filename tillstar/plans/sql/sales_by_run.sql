-- For each replayed run, the labelled sales that the raw rows loaded by then would give.
WITH snapshots AS (FROM item_snapshots), headers AS (FROM pos_orders), lines AS (FROM pos_order_lines)
SELECT 1 AS run, * FROM (
    WITH item_snapshots AS (FROM snapshots WHERE loaded_at < '2026-07-01'),
         pos_orders AS (FROM headers WHERE loaded_at < '2026-07-01'),
         pos_order_lines AS (FROM lines WHERE loaded_at < '2026-07-01')
    FROM {labelled_sales}
)
UNION ALL
SELECT 2, * FROM (
    WITH item_snapshots AS (FROM snapshots WHERE loaded_at < '2026-12-01'),
         pos_orders AS (FROM headers WHERE loaded_at < '2026-12-01'),
         pos_order_lines AS (FROM lines WHERE loaded_at < '2026-12-01')
    FROM {labelled_sales}
)
UNION ALL
SELECT 3, * FROM {labelled_sales}
