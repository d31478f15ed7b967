-- A relation called stored after taking what the relation offered has past its high-water mark.
WITH taken AS (
    FROM offered WHERE date_key > (SELECT coalesce(max(date_key), DATE '1900-01-01') FROM stored)
)
FROM stored ANTI JOIN taken USING (sales_key)
UNION ALL
FROM taken
