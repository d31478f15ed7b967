WITH attributes AS (
    SELECT item_id, version_number::INTEGER AS version_number, valid_from AS changed_on,
           unnest(['item_name', 'category_group', 'category', 'supplier', 'price', 'cost']) AS attribute,
           unnest([item_name, category_group, category, supplier, price::VARCHAR, cost::VARCHAR]) AS new_value
    FROM {numbered_versions}
)
SELECT item_id, version_number, attribute, changed_on,
       lag(new_value) OVER (PARTITION BY item_id, attribute ORDER BY version_number) AS old_value, new_value
FROM attributes
QUALIFY version_number > 1 AND old_value IS DISTINCT FROM new_value
