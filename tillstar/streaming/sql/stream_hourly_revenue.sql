SELECT split_part(ledger_key, '/', 1) AS store, date_trunc('hour', sent_at) AS hour_start,
       count(*) AS line_count, sum(qty)::BIGINT AS units_sold, sum(net_price) AS net_revenue
FROM {typed_lines}
WHERE sent_at IS NOT NULL AND NOT is_voided
GROUP BY ALL
