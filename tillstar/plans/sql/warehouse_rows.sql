-- Every row of the ledger, the raw tables and the marts, as text beside its table's name.
SELECT 'ingested_files' AS table_name, t::VARCHAR AS content FROM ingested_files AS t
UNION ALL SELECT 'item_snapshots', t::VARCHAR FROM item_snapshots AS t
UNION ALL SELECT 'pos_orders', t::VARCHAR FROM pos_orders AS t
UNION ALL SELECT 'pos_order_lines', t::VARCHAR FROM pos_order_lines AS t
UNION ALL SELECT 'dim_item_history', t::VARCHAR FROM {dim_item_history} AS t
UNION ALL SELECT 'dim_item', t::VARCHAR FROM {dim_item} AS t
UNION ALL SELECT 'dim_vendor', t::VARCHAR FROM {dim_vendor} AS t
UNION ALL SELECT 'dim_category', t::VARCHAR FROM {dim_category} AS t
UNION ALL SELECT 'dim_date', t::VARCHAR FROM {calendar_days} AS t
UNION ALL SELECT 'fact_sales', t::VARCHAR FROM {fact_sales} AS t
UNION ALL SELECT 'daily_sales_summary', t::VARCHAR FROM {daily_sales_summary} AS t
