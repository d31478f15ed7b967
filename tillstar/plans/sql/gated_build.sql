WITH kept_snapshots AS MATERIALIZED (SELECT unnest(raw) FROM {judged_snapshots} WHERE reason IS NULL),
kept_orders AS MATERIALIZED (SELECT unnest(raw) FROM {judged_orders} WHERE reason IS NULL),
kept_lines AS MATERIALIZED (SELECT unnest(raw) FROM {judged_lines} WHERE reason IS NULL)
SELECT 'raw' AS attempt, * FROM {gate_outcomes}
UNION ALL
SELECT 'cleaned', * FROM (
    WITH item_snapshots AS (FROM kept_snapshots), pos_orders AS (FROM kept_orders),
         pos_order_lines AS (FROM kept_lines)
    FROM {gate_outcomes}
)
