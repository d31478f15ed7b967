SELECT * FROM {fact_sales} WHERE net_price < 0
