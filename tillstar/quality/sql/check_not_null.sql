SELECT * EXCLUDE (value, is_key) FROM {checked_values} WHERE value IS NULL
