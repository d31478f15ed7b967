-- The incrementally grown fact, with labels, as it stands after each replayed run.
WITH seen AS MATERIALIZED (SELECT * EXCLUDE (line, item) FROM {sales_by_run}),
after_first AS (FROM seen WHERE run = 1),
after_second AS (WITH stored AS (FROM after_first), offered AS (FROM seen WHERE run = 2) FROM {extended}),
after_third AS (WITH stored AS (FROM after_second), offered AS (FROM seen WHERE run = 3) FROM {extended})
FROM after_first
UNION ALL SELECT * REPLACE (2 AS run) FROM after_second
UNION ALL SELECT * REPLACE (3 AS run) FROM after_third
