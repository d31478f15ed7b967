WITH firsts AS (SELECT item_id, min(valid_from) AS first_version FROM {dim_item_history} GROUP BY item_id)
SELECT item_id,
       CASE WHEN item_id IS NULL THEN 'no_item_id' WHEN date_key IS NULL THEN 'no_date'
            WHEN first_version IS NULL THEN 'unknown_item' ELSE 'before_first_version' END AS reason,
       count(*) AS line_count, sum(net_price) AS net_revenue,
       min(date_key) AS first_sale, max(date_key) AS last_sale, first_version
FROM {fact_sales} AS fact LEFT JOIN firsts USING (item_id)
WHERE item_history_key IS NULL
GROUP BY ALL
