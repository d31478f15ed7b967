-- The ledger's header and line files, with the store and day in their path.
SELECT *, pieces[1] AS store, try_strptime(pieces[2], '%Y%m%d')::DATE AS day
FROM (SELECT *, string_split(ledger_key, '/') AS pieces FROM ingested_files)
WHERE source_type IN ('pos_orders', 'pos_order_lines') AND len(pieces) = 3
  AND regexp_full_match(pieces[2], '\d{8}') AND day >= DATE '0001-01-01'
