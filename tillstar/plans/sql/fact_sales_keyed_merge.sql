-- Each id's latest line, as valued by the first run that saw it.
SELECT * EXCLUDE (run, category_group, category, line, item)
FROM {sales_by_run}
WHERE sales_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sales_key
    ORDER BY line.loaded_at DESC, line.raw.export_date DESC, line.raw.export_filename DESC,
             order_id DESC, line.raw.sent_date DESC, item_id DESC, line.raw.menu_item DESC,
             line.sales_category DESC, line.raw.gross_price DESC, line.raw.discount DESC,
             line.raw.net_price DESC, qty DESC, line.raw.void_flag DESC, run
) = 1
