-- One row per basket and item in it.
SELECT DISTINCT order_id, item_id FROM {counted_sales} WHERE item_id IS NOT NULL
