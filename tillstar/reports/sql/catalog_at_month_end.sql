SELECT as_of, item_id, item_history_key, category_group, category, supplier, price, cost,
       (as_of - valid_from)::INTEGER AS days_in_force
FROM (SELECT DISTINCT last_day(date_day) AS as_of FROM {calendar_days}) AS month_ends
JOIN {dim_item_history} AS history ON valid_from <= as_of AND coalesce(valid_to, DATE 'infinity') > as_of
