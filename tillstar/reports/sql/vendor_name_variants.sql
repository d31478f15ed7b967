WITH vendors AS (
    SELECT md5(supplier) AS vendor_key, supplier AS vendor_name,
           trim(regexp_replace(lower(nfc_normalize(supplier)), '[ \t\r\n]+', ' ', 'g'), ' ') AS normal_name,
           count(*) AS snapshot_rows
    FROM item_snapshots WHERE supplier IS NOT NULL GROUP BY supplier
)
SELECT *, first_value(vendor_name) OVER (
    PARTITION BY normal_name ORDER BY snapshot_rows DESC, vendor_name
) AS preferred_name
FROM vendors
QUALIFY count(*) OVER (PARTITION BY normal_name) > 1
