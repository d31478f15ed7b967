WITH punctual AS (
    SELECT unnest(raw) FROM {typed_snapshots} WHERE (loaded_at::DATE - export_date > 1) IS NOT TRUE
),
was AS (
    WITH item_snapshots AS (FROM punctual)
    SELECT DISTINCT item_id, date_key, qty, net_price, item_history_key, vendor_key, category_key,
                    extended_cost, margin_amount
    FROM {fact_sales}
)
SELECT fact.item_selection_id, fact.date_key, fact.item_id,
       was.item_history_key AS old_item_history_key, fact.item_history_key AS new_item_history_key,
       was.vendor_key AS old_vendor_key, fact.vendor_key AS new_vendor_key,
       was.category_key AS old_category_key, fact.category_key AS new_category_key,
       was.extended_cost AS old_extended_cost, fact.extended_cost AS new_extended_cost,
       was.margin_amount AS old_margin_amount, fact.margin_amount AS new_margin_amount
FROM {fact_sales} AS fact
JOIN was ON was.item_id = fact.item_id AND was.date_key = fact.date_key
        AND was.qty IS NOT DISTINCT FROM fact.qty AND was.net_price IS NOT DISTINCT FROM fact.net_price
WHERE (was.item_history_key, was.vendor_key, was.category_key, was.extended_cost) IS DISTINCT FROM
      (fact.item_history_key, fact.vendor_key, fact.category_key, fact.extended_cost)
