-- Staged order lines, with the raw row that each came from.
SELECT item_selection_id, order_id,
       CASE WHEN regexp_full_match(export_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?)?')
             AND export_date >= '0001'
            THEN try_cast(export_date AS TIMESTAMP)::DATE END AS export_date,
       CASE WHEN regexp_full_match(sent_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?)?')
             AND sent_date >= '0001'
            THEN try_cast(sent_date AS TIMESTAMP) END AS sent_at,
       item_id, menu_item AS item_name_at_sale, sales_category,
       try_cast(gross_price::VARCHAR AS DECIMAL(10, 2)) AS gross_price,
       try_cast(discount::VARCHAR AS DECIMAL(10, 2)) AS discount,
       try_cast(net_price::VARCHAR AS DECIMAL(10, 2)) AS net_price,
       qty,
       void_flag <> 0 AS is_voided,
       ledger_key, loaded_at, raw
FROM pos_order_lines AS raw
