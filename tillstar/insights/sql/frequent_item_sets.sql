WITH RECURSIVE members AS MATERIALIZED {basket_members},
occurrences (order_id, item_ids) AS (
    SELECT order_id, [item_id] FROM members
    UNION ALL
    SELECT order_id, list_append(item_ids, item_id)
    FROM occurrences JOIN members USING (order_id)
    WHERE item_id > item_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY item_ids, item_id) >= 20
)
SELECT item_ids, len(item_ids)::INTEGER AS set_size, count(*) AS basket_count,
       count(*) / (SELECT count(DISTINCT order_id) FROM members) AS support
FROM occurrences
WHERE len(item_ids) > 1
GROUP BY item_ids
