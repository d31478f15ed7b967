WITH item_snapshots AS MATERIALIZED {landed_snapshots},
     pos_orders AS MATERIALIZED {landed_orders},
     pos_order_lines AS MATERIALIZED {landed_lines}
SELECT * FROM {fact_sales}
