WITH members AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS baskets FROM {basket_members})
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS pair_count,
       a.baskets AS count_a, b.baskets AS count_b,
       count(*) / a.baskets AS confidence_a_b, count(*) / b.baskets AS confidence_b_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.baskets, b.baskets
HAVING pair_count >= 5
