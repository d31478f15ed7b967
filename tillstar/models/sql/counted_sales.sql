-- The sales that are known not to be void, with their labels and month.
SELECT *, date_trunc('month', date_key)::DATE AS month FROM {labelled_sales} WHERE is_voided = false
