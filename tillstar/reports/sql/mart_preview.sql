SELECT (row_number() OVER (ORDER BY date_key DESC, category_group, category))::INTEGER AS position, *
FROM {daily_sales_summary}
QUALIFY position <= 10
