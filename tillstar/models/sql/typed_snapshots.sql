-- Staged catalog rows, with the raw row that each came from.
WITH timed AS (
    SELECT *, raw,
           CASE WHEN regexp_full_match(export_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?)?')
                 AND export_date >= '0001'
                THEN try_cast(export_date AS TIMESTAMP) END AS export_ts
    FROM item_snapshots AS raw
)
SELECT item_id, export_ts, export_ts::DATE AS export_date, export_filename, name AS item_name,
       category_group, category, supplier,
       try_cast(price::VARCHAR AS DECIMAL(10, 2)) AS price,
       try_cast(cost::VARCHAR AS DECIMAL(10, 2)) AS cost,
       try_cast(gross_margin::VARCHAR AS DECIMAL(6, 4)) AS gross_margin,
       barcode,
       md5(item_id || '|' || timed.export_date) AS item_snapshot_key,
       ledger_key, loaded_at, raw
FROM timed
