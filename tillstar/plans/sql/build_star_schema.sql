SELECT 'dim_item_history' AS table_name, count(*) AS row_count, count(DISTINCT item_history_key) AS key_count
FROM {dim_item_history}
UNION ALL SELECT 'dim_item', count(*), count(DISTINCT item_key) FROM {dim_item}
UNION ALL SELECT 'dim_vendor', count(*), count(DISTINCT vendor_key) FROM {dim_vendor}
UNION ALL SELECT 'dim_category', count(*), count(DISTINCT category_key) FROM {dim_category}
UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_day) FROM {calendar_days}
UNION ALL SELECT 'fact_sales', count(*), count(DISTINCT sales_key) FROM {fact_sales}
UNION ALL SELECT 'daily_sales_summary', count(*), count(DISTINCT date_key) FROM {daily_sales_summary}
