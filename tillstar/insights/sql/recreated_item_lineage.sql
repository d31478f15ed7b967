WITH RECURSIVE snapshots AS (
    FROM {stage_item_snapshots} WHERE item_id IS NOT NULL AND export_date IS NOT NULL
),
items AS (
    SELECT item_id, min(export_date) AS first_seen, max(export_date) AS last_seen FROM snapshots GROUP BY item_id
),
labels AS (SELECT DISTINCT item_id, barcode FROM snapshots WHERE barcode <> ''),
reached (item_id, relative) AS (
    SELECT item_id, item_id FROM items
    UNION
    SELECT reached.item_id, theirs.item_id
    FROM reached
    JOIN labels AS ours ON ours.item_id = reached.relative
    JOIN labels AS theirs USING (barcode)
),
families AS (SELECT item_id, min(relative) AS family FROM reached GROUP BY item_id)
SELECT item_id, first_value(item_id) OVER by_age AS product_id, row_number() OVER by_age AS generation,
       count(*) OVER (PARTITION BY family) AS member_count, first_seen, last_seen
FROM items JOIN families USING (item_id)
WINDOW by_age AS (PARTITION BY family ORDER BY first_seen, item_id)
