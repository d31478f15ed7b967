WITH delivered AS {daily_deliveries},
spans AS (SELECT store, min(day) AS since, max(max(day)) OVER () AS until FROM delivered GROUP BY store),
days AS (SELECT store, unnest(generate_series(since, until, INTERVAL 1 DAY))::DATE AS day FROM spans),
owed AS (SELECT store, unnest(['pos_orders', 'pos_order_lines']) AS source_type, day FROM days),
missing AS (
    SELECT *, day - (row_number() OVER (PARTITION BY store, source_type ORDER BY day))::INTEGER AS stretch
    FROM owed ANTI JOIN delivered USING (store, source_type, day)
)
SELECT store, source_type, min(day) AS first_day, max(day) AS last_day, count(*) AS day_count
FROM missing
GROUP BY store, source_type, stretch
