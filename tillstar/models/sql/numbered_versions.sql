-- The item history, with each version's number within its item.
WITH ordered AS (
    SELECT *, row_number() OVER (
        PARTITION BY item_id
        ORDER BY export_ts, item_name NULLS FIRST, category_group NULLS FIRST, category NULLS FIRST,
                 supplier NULLS FIRST, price NULLS FIRST, cost NULLS FIRST,
                 gross_margin NULLS FIRST, barcode NULLS FIRST
    ) AS place
    FROM {stage_item_snapshots}
    WHERE item_id IS NOT NULL AND export_date IS NOT NULL
),
numbered AS (
    SELECT this.*, count(*) FILTER (
        WHERE earlier.item_name IS NULL
           OR (this.item_name, this.category_group, this.category, this.supplier, this.price, this.cost)
              IS DISTINCT FROM
              (earlier.item_name, earlier.category_group, earlier.category, earlier.supplier, earlier.price, earlier.cost)
    ) OVER (PARTITION BY this.item_id ORDER BY this.place) AS version_number
    FROM ordered AS this
    LEFT JOIN ordered AS earlier ON earlier.item_id = this.item_id AND earlier.place = this.place - 1
),
versions AS (
    SELECT item_id, item_name, category_group, category, supplier, price, cost,
           max(gross_margin) AS gross_margin, max(barcode) AS barcode,
           min(export_date) AS valid_from, version_number
    FROM numbered
    GROUP BY ALL
)
SELECT md5(this.item_id || '|' || strftime(this.valid_from, '%Y-%m-%d')) AS item_history_key,
       this.*, later.valid_from AS valid_to, later.item_id IS NULL AS is_current
FROM versions AS this
LEFT JOIN versions AS later
       ON later.item_id = this.item_id AND later.version_number = this.version_number + 1
