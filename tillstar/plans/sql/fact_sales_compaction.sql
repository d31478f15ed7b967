WITH fact AS {fact_sales}
SELECT CASE WHEN date_key IS NULL THEN 'undated'
            WHEN date_key < open_month THEN strftime(date_key, '%Y-%m')
            ELSE strftime(date_key, '%Y-%m-%d') END AS period,
       count(*) AS row_count, count(DISTINCT sales_key) AS key_count,
       sum(net_price) AS net_total, sum(margin_amount) AS margin_total
FROM (SELECT *, date_trunc('month', max(date_key) OVER ()) AS open_month FROM fact)
GROUP BY period
