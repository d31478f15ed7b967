WITH grown AS MATERIALIZED {grown_sales_by_run}
SELECT 1 AS run, * FROM (WITH sales AS (FROM grown WHERE run = 1) FROM {summarized})
UNION ALL SELECT 2, * FROM (WITH sales AS (FROM grown WHERE run = 2) FROM {summarized})
UNION ALL SELECT 3, * FROM (WITH sales AS (FROM grown WHERE run = 3) FROM {summarized})
