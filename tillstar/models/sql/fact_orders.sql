WITH headers AS (
    SELECT *, bool_or(is_voided) OVER (PARTITION BY order_id) AS any_void
    FROM {typed_orders}
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY loaded_at DESC, raw.export_date DESC, raw.export_filename DESC, raw.opened DESC,
                 guest_count DESC, raw.discount_amount DESC, raw.total DESC, raw.voided DESC,
                 ledger_key DESC
    ) = 1
),
totals AS (
    SELECT order_id, count(*) AS line_count,
           count(DISTINCT item_id) FILTER (NOT is_voided) AS item_count,
           (sum(qty) FILTER (NOT is_voided))::BIGINT AS units_sold,
           sum(net_price) FILTER (NOT is_voided) AS net_revenue,
           sum(margin_amount) FILTER (NOT is_voided) AS total_margin
    FROM {fact_sales}
    GROUP BY order_id
)
SELECT order_id, split_part(ledger_key, '/', 1) AS store, export_date AS date_key, opened_at,
       guest_count, order_total, any_void AS is_voided,
       coalesce(line_count, 0) AS line_count, coalesce(item_count, 0) AS item_count,
       units_sold, net_revenue, total_margin,
       round(total_margin::DOUBLE / nullif(net_revenue, 0)::DOUBLE * 10000) / 10000 AS blended_margin_pct
FROM headers LEFT JOIN totals USING (order_id)
