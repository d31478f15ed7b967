SELECT item_selection_id, date_key, item_id, qty, gross_price,
       item.price::DECIMAL(38, 2) * qty AS expected_gross,
       line.sales_category, item.category AS catalog_category,
       (gross_price <> expected_gross) IS TRUE AS price_differs,
       (line.sales_category <> catalog_category) IS TRUE AS category_differs
FROM {counted_sales}
WHERE price_differs OR category_differs
