SELECT md5(concat(category_group, '|', category)) AS category_key, category_group, category
FROM item_snapshots
WHERE category IS NOT NULL
GROUP BY category_group, category
