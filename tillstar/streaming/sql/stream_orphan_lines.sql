SELECT item_selection_id, order_id, ledger_key, loaded_at, net_price
FROM {typed_lines} AS line
WHERE NOT EXISTS (
    FROM pos_orders AS header
    WHERE header.order_id = line.order_id
      AND header.loaded_at BETWEEN line.loaded_at - INTERVAL 72 HOUR AND line.loaded_at + INTERVAL 72 HOUR
)
