WITH sales AS {labelled_sales}
SELECT * FROM {summarized}
