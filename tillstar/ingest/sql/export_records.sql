-- Every record of every routed file: its number and its fields as text.
WITH split AS (
    SELECT ledger_key, source_type,
           [rtrim(line, chr(13))
            FOR line IN regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^\n])+')
            IF line <> chr(13)][2:] AS records
    FROM {pending_export_files} AS files
    JOIN export_files ON file_path = ledger_key
    WHERE source_type IS NOT NULL
),
numbered AS (
    SELECT ledger_key, source_type, generate_subscripts(records, 1) AS record_number,
           unnest(records) AS record
    FROM split
)
SELECT ledger_key, source_type, record_number,
       [nullif(CASE WHEN field LIKE '"%"' THEN replace(regexp_extract(field, '(?s)^"(.*)"$', 1), '""', '"')
                    ELSE field END, '')
        FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^,])*)', 1)] AS f
FROM numbered
