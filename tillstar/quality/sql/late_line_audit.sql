WITH lines AS (
    SELECT *,
           coalesce(max(export_date) OVER (ORDER BY loaded_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
                    DATE '1900-01-01') AS high_water_mark,
           export_date <= high_water_mark AS late,
           min(loaded_at) OVER (PARTITION BY item_selection_id) AS first_load
    FROM {typed_lines}
)
SELECT loaded_at, high_water_mark, count(*) AS line_count,
       count(*) FILTER (export_date IS NULL) AS undated_lines,
       count(*) FILTER (late) AS late_lines,
       coalesce(sum(net_price) FILTER (late), 0) AS late_net,
       count(item_selection_id) FILTER (late AND first_load = loaded_at) AS unseen_late_lines,
       (high_water_mark - min(export_date) FILTER (late))::INTEGER AS max_days_behind
FROM lines
GROUP BY loaded_at, high_water_mark
