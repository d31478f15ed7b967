SELECT store, source_type, count(*) AS file_count,
       count(*) FILTER (ingested_at::DATE > day + 1) AS late_files,
       max(ingested_at::DATE - day)::INTEGER AS longest_delay, max(day) AS last_day,
       (max(max(day)) OVER () - max(day))::INTEGER AS days_behind
FROM {daily_deliveries}
GROUP BY store, source_type
