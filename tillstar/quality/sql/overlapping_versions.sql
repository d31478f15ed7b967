-- The overlapping pairs in a relation called history, which the including query defines.
WITH spans AS (
    SELECT DISTINCT item_id, valid_from, coalesce(valid_to, DATE '9999-12-31') AS valid_to FROM history
)
SELECT item_id, a.valid_from AS a_valid_from, a.valid_to AS a_valid_to,
       b.valid_from AS b_valid_from, b.valid_to AS b_valid_to
FROM spans AS a JOIN spans AS b USING (item_id)
WHERE a.valid_from < b.valid_from AND b.valid_from < a.valid_to
