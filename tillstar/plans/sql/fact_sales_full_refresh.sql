WITH both_states AS (
    SELECT false AS refreshed, * FROM {fact_sales_incremental}
    UNION ALL
    SELECT true, * FROM {fact_sales}
)
SELECT date_key,
       count(*) FILTER (NOT refreshed) AS rows_before,
       count(*) FILTER (refreshed) AS rows_after,
       coalesce(sum(net_price) FILTER (NOT refreshed AND NOT is_voided), 0) AS net_before,
       coalesce(sum(net_price) FILTER (refreshed AND NOT is_voided), 0) AS net_after,
       coalesce(sum(margin_amount) FILTER (NOT refreshed AND NOT is_voided), 0) AS margin_before,
       coalesce(sum(margin_amount) FILTER (refreshed AND NOT is_voided), 0) AS margin_after
FROM both_states
GROUP BY date_key
