WITH sales AS (FROM {counted_sales} WHERE date_key IS NOT NULL AND qty > 0),
sold AS (SELECT item_id, max(date_key) AS last_sale FROM sales GROUP BY item_id),
listed AS (
    SELECT item_id, min(export_date) AS first_listed, max(export_date) AS last_listed
    FROM {stage_item_snapshots} GROUP BY item_id
),
measured AS (
    SELECT item_id, item_name, category, supplier, last_sale, last_listed,
           ((SELECT max(date_key) FROM sales) - coalesce(last_sale, first_listed))::INTEGER AS idle_days
    FROM {dim_item} AS items JOIN listed USING (item_id) LEFT JOIN sold USING (item_id)
)
SELECT * FROM measured WHERE idle_days >= 90
