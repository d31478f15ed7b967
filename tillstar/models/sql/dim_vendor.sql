SELECT md5(supplier) AS vendor_key, supplier AS vendor_name
FROM item_snapshots
WHERE supplier IS NOT NULL
GROUP BY supplier
