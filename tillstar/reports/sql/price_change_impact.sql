WITH changes AS (
    SELECT item_id, valid_from AS changed_on,
           lag(price) OVER (PARTITION BY item_id ORDER BY valid_from) AS old_price, price AS new_price
    FROM {dim_item_history}
    WHERE valid_to IS DISTINCT FROM valid_from
    QUALIFY old_price <> new_price
)
SELECT item_id, changed_on, old_price, new_price,
       coalesce(sum(qty) FILTER (changed_on - date_key BETWEEN 1 AND 28), 0)::BIGINT AS units_before,
       coalesce(sum(qty) FILTER (date_key - changed_on BETWEEN 0 AND 27), 0)::BIGINT AS units_after,
       coalesce(sum(margin_amount) FILTER (changed_on - date_key BETWEEN 1 AND 28), 0) AS margin_before,
       coalesce(sum(margin_amount) FILTER (date_key - changed_on BETWEEN 0 AND 27), 0) AS margin_after
FROM changes LEFT JOIN {counted_sales} AS sales USING (item_id)
GROUP BY ALL
