WITH loaded AS MATERIALIZED {loadable_files},
snapshots AS MATERIALIZED (FROM item_snapshots UNION ALL FROM {landed_snapshots} AS landed SEMI JOIN loaded USING (ledger_key)),
headers AS MATERIALIZED (FROM pos_orders UNION ALL FROM {landed_orders} AS landed SEMI JOIN loaded USING (ledger_key)),
lines AS MATERIALIZED (FROM pos_order_lines UNION ALL FROM {landed_lines} AS landed SEMI JOIN loaded USING (ledger_key)),
stored AS {labelled_sales},
offered AS (
    WITH item_snapshots AS (FROM snapshots), pos_orders AS (FROM headers), pos_order_lines AS (FROM lines)
    FROM {labelled_sales}
),
sales AS {extended}
SELECT * FROM {summarized}
