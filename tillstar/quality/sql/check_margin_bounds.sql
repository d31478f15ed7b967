SELECT * FROM {fact_sales} WHERE is_voided = false AND margin_pct NOT BETWEEN -1 AND 1
