-- Staged order headers, with the raw row that each came from.
SELECT order_id,
       CASE WHEN regexp_full_match(export_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?)?')
             AND export_date >= '0001'
            THEN try_cast(export_date AS TIMESTAMP)::DATE END AS export_date,
       CASE WHEN regexp_full_match(opened, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?)?')
             AND opened >= '0001'
            THEN try_cast(opened AS TIMESTAMP) END AS opened_at,
       guest_count,
       try_cast(discount_amount::VARCHAR AS DECIMAL(10, 2)) AS discount_amount,
       try_cast(total::VARCHAR AS DECIMAL(10, 2)) AS order_total,
       voided <> 0 AS is_voided,
       ledger_key, loaded_at, raw
FROM pos_orders AS raw
