WITH grown AS MATERIALIZED {fact_sales_incremental},
rebuilt AS (SELECT date_trunc('month', max(date_key) - 60) AS since FROM grown),
recent AS (
    FROM {fact_sales} WHERE date_key >= (SELECT since FROM rebuilt)
    QUALIFY sales_key IS NULL OR date_key = max(date_key) OVER (PARTITION BY sales_key)
)
SELECT * FROM grown ANTI JOIN recent USING (sales_key)
WHERE date_key IS NULL OR date_key < (SELECT since FROM rebuilt)
UNION ALL
SELECT * FROM recent
