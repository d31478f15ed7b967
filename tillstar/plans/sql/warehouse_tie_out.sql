WITH raw_months AS (
    SELECT date_trunc('month', export_date)::DATE AS month, count(*) AS raw_lines,
           count(*) FILTER (ledger_key NOT IN (SELECT ledger_key FROM ingested_files)) AS unrecorded_lines,
           coalesce(sum(net_price), 0) AS raw_net
    FROM {typed_lines}
    GROUP BY 1
),
rejects AS (SELECT unnest(raw) FROM {judged_lines} WHERE reason IS NOT NULL),
quarantined AS (
    WITH pos_order_lines AS (FROM rejects)
    SELECT date_trunc('month', export_date)::DATE AS month, count(*) AS lines FROM {typed_lines} GROUP BY 1
),
fact AS (
    SELECT date_trunc('month', date_key)::DATE AS month, count(*) AS lines, sum(net_price) AS net,
           sum(net_price) FILTER (is_voided) AS voided,
           sum(net_price) FILTER (is_voided IS NULL) AS undecided,
           sum(net_price) FILTER (NOT is_voided) AS counted
    FROM {fact_sales_incremental}
    GROUP BY 1
)
SELECT raw_months.month, raw_lines, unrecorded_lines, coalesce(quarantined.lines, 0) AS quarantined_lines,
       coalesce(fact.lines, 0) AS fact_lines, raw_net, raw_net - coalesce(net, 0) AS absent_net,
       coalesce(voided, 0) AS voided_net, coalesce(undecided, 0) AS unknown_net,
       coalesce(counted, 0) AS summary_net
FROM raw_months
LEFT JOIN quarantined ON quarantined.month IS NOT DISTINCT FROM raw_months.month
LEFT JOIN fact ON fact.month IS NOT DISTINCT FROM raw_months.month
