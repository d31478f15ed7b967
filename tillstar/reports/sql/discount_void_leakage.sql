SELECT split_part(line.ledger_key, '/', 1) AS store, date_trunc('month', date_key)::DATE AS month,
       count(*) AS line_count, count(*) FILTER (is_voided) AS voided_lines,
       count(*) FILTER (is_voided IS NULL) AS unknown_lines,
       count(*) FILTER (NOT is_voided AND net_price = 0 AND gross_price > 0) AS free_lines,
       coalesce(sum(net_price) FILTER (is_voided), 0) AS voided_net,
       coalesce(sum(gross_price) FILTER (NOT is_voided), 0) AS gross_revenue,
       coalesce(sum(discount) FILTER (NOT is_voided), 0) AS total_discount,
       voided_lines / line_count AS void_rate,
       total_discount::DOUBLE / nullif(gross_revenue, 0)::DOUBLE AS discount_rate
FROM {labelled_sales}
WHERE date_key IS NOT NULL
GROUP BY store, month
