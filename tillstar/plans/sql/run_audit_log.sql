WITH runs (run, until) AS (
    VALUES (1, TIMESTAMP '2026-12-02'), (2, TIMESTAMP '2026-12-03'), (3, TIMESTAMP '2026-12-04'),
           (4, TIMESTAMP '2026-12-05'), (5, TIMESTAMP 'infinity')
),
lines AS MATERIALIZED {typed_lines},
raw_rows AS (
    SELECT loaded_at, list_count([raw.export_date]) + list_count([raw.price, raw.cost, raw.gross_margin])
           - list_count([export_date]) - list_count([price, cost, gross_margin]) AS bad
    FROM {typed_snapshots}
    UNION ALL
    SELECT loaded_at, list_count([raw.export_date, raw.opened]) + list_count([raw.discount_amount, raw.total])
           - list_count([export_date, opened_at]) - list_count([discount_amount, order_total])
    FROM {typed_orders}
    UNION ALL
    SELECT loaded_at, list_count([raw.export_date, raw.sent_date])
           + list_count([raw.gross_price, raw.discount, raw.net_price])
           - list_count([export_date, sent_at]) - list_count([gross_price, discount, net_price])
    FROM lines
),
arrivals AS (SELECT (SELECT min(run) FROM runs WHERE loaded_at < until) AS run, bad FROM raw_rows),
-- The fact's latest date is always the latest of the lines seen so far.
marks AS (
    SELECT run, until, (SELECT max(export_date) FROM lines WHERE loaded_at < until) AS mark FROM runs
),
inserted AS (
    SELECT this.run, item_selection_id, export_date
    FROM marks AS this
    LEFT JOIN marks AS previous ON previous.run = this.run - 1
    JOIN lines ON loaded_at < this.until
    WHERE this.run = 1 OR export_date > coalesce(previous.mark, DATE '1900-01-01')
),
changes AS (
    SELECT run, export_date, 1 AS gain FROM inserted
    UNION ALL
    SELECT (SELECT min(run) FROM inserted WHERE item_selection_id = old.item_selection_id AND run > old.run),
           export_date, -1
    FROM inserted AS old
)
SELECT run,
       (SELECT count(*) FROM arrivals WHERE run = marks.run) AS arrived_rows,
       (SELECT coalesce(sum(bad), 0)::BIGINT FROM arrivals WHERE run = marks.run) AS bad_values,
       (SELECT if(sum(bad) > 0, 'warned', 'ok') FROM arrivals WHERE run = marks.run) AS status,
       (SELECT count(*) FROM changes WHERE run = marks.run AND gain > 0) AS inserted_rows,
       (SELECT count(*) FROM changes WHERE run = marks.run AND gain < 0) AS deleted_rows,
       (SELECT count(DISTINCT [export_date]) FROM changes WHERE run = marks.run) AS changed_days,
       (SELECT coalesce(sum(gain), 0)::BIGINT FROM changes WHERE run <= marks.run) AS fact_rows,
       mark AS high_water_mark
FROM marks
