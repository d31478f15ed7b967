SELECT item_history_key AS item_key, * EXCLUDE (item_history_key, valid_to, is_current)
FROM {dim_item_history}
WHERE is_current
