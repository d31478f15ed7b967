SELECT DISTINCT * FROM {stage_order_lines}
