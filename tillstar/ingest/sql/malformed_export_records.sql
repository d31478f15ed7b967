WITH records AS {export_records},
widths (source_type, width) AS (
    VALUES ('item_snapshots', 11), ('pos_orders', 8), ('pos_order_lines', 13)
),
numbers (source_type, place, column_name, is_int) AS (
    VALUES ('item_snapshots', 8, 'price', false), ('item_snapshots', 9, 'cost', false),
           ('item_snapshots', 10, 'gross_margin', false),
           ('pos_orders', 5, 'guest_count', true), ('pos_orders', 6, 'discount_amount', false),
           ('pos_orders', 7, 'total', false), ('pos_orders', 8, 'voided', true),
           ('pos_order_lines', 9, 'gross_price', false), ('pos_order_lines', 10, 'discount', false),
           ('pos_order_lines', 11, 'net_price', false), ('pos_order_lines', 12, 'qty', true),
           ('pos_order_lines', 13, 'void_flag', true)
)
SELECT ledger_key, record_number, 'field_count' AS reason, NULL::VARCHAR AS column_name
FROM records JOIN widths USING (source_type)
WHERE len(f) <> width
UNION ALL
SELECT ledger_key, record_number, 'bad_number', arg_min(column_name, place)
FROM records JOIN widths USING (source_type) JOIN numbers USING (source_type)
WHERE len(f) = width AND f[place] IS NOT NULL AND NOT CASE
    WHEN is_int THEN regexp_full_match(f[place], '[+-]?\d+') AND try_cast(f[place] AS INTEGER) IS NOT NULL
    ELSE regexp_full_match(f[place], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') END
GROUP BY ledger_key, record_number
