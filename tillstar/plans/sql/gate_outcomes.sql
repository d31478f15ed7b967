-- The outcome of one gated build: a table is skipped if anything upstream of it has failures.
WITH RECURSIVE failures AS MATERIALIZED (
    SELECT table_name, sum(failures)::BIGINT AS failures FROM {run_data_checks} GROUP BY table_name
),
sizes AS (
    SELECT table_name, row_count FROM {build_star_schema}
    UNION ALL SELECT unnest(['item_snapshots', 'stage_item_snapshots']), count(*) FROM item_snapshots
    UNION ALL SELECT unnest(['pos_orders', 'stage_orders']), count(*) FROM pos_orders
    UNION ALL SELECT unnest(['pos_order_lines', 'stage_order_lines']), count(*) FROM pos_order_lines
),
needs (table_name, needed) AS (
    VALUES ('stage_item_snapshots', 'item_snapshots'), ('stage_orders', 'pos_orders'),
           ('stage_order_lines', 'pos_order_lines'), ('dim_item_history', 'stage_item_snapshots'),
           ('dim_vendor', 'stage_item_snapshots'), ('dim_category', 'stage_item_snapshots'),
           ('dim_item', 'dim_item_history'), ('fact_sales', 'stage_orders'),
           ('fact_sales', 'stage_order_lines'), ('fact_sales', 'dim_item_history'),
           ('fact_sales', 'dim_vendor'), ('fact_sales', 'dim_category'),
           ('daily_sales_summary', 'fact_sales'), ('daily_sales_summary', 'dim_category')
),
skipped (table_name) AS (
    SELECT needs.table_name FROM needs JOIN failures ON failures.table_name = needed WHERE failures.failures > 0
    UNION
    SELECT needs.table_name FROM needs JOIN skipped ON skipped.table_name = needed
)
SELECT table_name, if(failures.failures = 0, 'passed', 'failed') AS status, row_count, failures.failures
FROM sizes JOIN failures USING (table_name) ANTI JOIN skipped USING (table_name)
UNION ALL
SELECT table_name, 'skipped', NULL, NULL FROM skipped
