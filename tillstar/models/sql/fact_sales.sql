SELECT * EXCLUDE (category_group, category, line, item) FROM {labelled_sales}
