WITH history AS MATERIALIZED {dim_item_history},
firsts AS (
    FROM history AS version
    WHERE valid_from = (SELECT min(valid_from) FROM history WHERE item_id = version.item_id)
      AND valid_to IS DISTINCT FROM valid_from
)
SELECT item_id, md5(item_id || '|' || strftime(min(date_key), '%Y-%m-%d')) AS item_history_key,
       min(date_key) AS valid_from, firsts.valid_from AS valid_to,
       item_name, category_group, category, supplier, price, cost, count(*) AS line_count,
       sum(try_cast(
           net_price::DECIMAL(38, 2) - try_cast(cost::DECIMAL(38, 2) * qty AS DECIMAL(18, 2))
           AS DECIMAL(18, 2)
       )) FILTER (NOT is_voided) AS recovered_margin
FROM {fact_sales} AS sale LEFT JOIN firsts USING (item_id)
WHERE item_id IS NOT NULL AND date_key IS NOT NULL AND sale.item_history_key IS NULL
GROUP BY item_id, firsts.valid_from, item_name, category_group, category, supplier, price, cost
