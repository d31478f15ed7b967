SELECT * EXCLUDE (run, category_group, category) FROM {grown_sales_by_run} WHERE run = 3
