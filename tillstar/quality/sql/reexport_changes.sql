WITH lines AS (
    SELECT * EXCLUDE (raw), min(loaded_at) OVER file AS first_load, max(loaded_at) OVER file AS last_load
    FROM {typed_lines}
    WINDOW file AS (PARTITION BY ledger_key)
    QUALIFY first_load < last_load
),
earliest AS (SELECT * EXCLUDE (loaded_at) FROM lines WHERE loaded_at = first_load),
latest AS (SELECT * EXCLUDE (loaded_at) FROM lines WHERE loaded_at = last_load),
differences AS (
    SELECT ledger_key, net_price, 1 AS direction FROM (FROM latest EXCEPT ALL FROM earliest)
    UNION ALL
    SELECT ledger_key, net_price, -1 FROM (FROM earliest EXCEPT ALL FROM latest)
)
SELECT ledger_key, first_load, last_load,
       count(*) FILTER (direction = 1) AS lines_added, count(*) FILTER (direction = -1) AS lines_dropped,
       coalesce(sum(direction * net_price), 0) AS net_change
FROM (SELECT DISTINCT ledger_key, first_load, last_load FROM lines) AS files
LEFT JOIN differences USING (ledger_key)
GROUP BY ALL
