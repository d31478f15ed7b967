WITH listed AS (
    SELECT DISTINCT split_part(ledger_key, '/', 1) AS store, export_date, item_id
    FROM {typed_snapshots} WHERE item_id IS NOT NULL AND export_date IS NOT NULL
),
exports AS (
    SELECT store, export_date, lag(export_date) OVER (PARTITION BY store ORDER BY export_date) AS previous_date
    FROM listed GROUP BY store, export_date QUALIFY previous_date IS NOT NULL
),
compared AS (
    SELECT store, exports.export_date, item_id, previous_date,
           bool_or(listed.export_date = exports.export_date) AS in_this,
           bool_or(listed.export_date = previous_date) AS in_previous,
           bool_or(listed.export_date < previous_date) AS in_earlier
    FROM exports JOIN listed USING (store)
    GROUP BY ALL
)
SELECT store, export_date, item_id, previous_date,
       CASE WHEN in_previous THEN 'removed' WHEN in_earlier THEN 'returned' ELSE 'added' END AS change
FROM compared
WHERE in_this <> in_previous
