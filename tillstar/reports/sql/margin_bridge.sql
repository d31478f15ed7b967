WITH items AS (
    SELECT item_id, month, sum(qty)::DOUBLE AS q, sum(net_price) / q AS p, sum(extended_cost) / q AS c,
           sum(margin_amount) AS margin
    FROM {counted_sales} WHERE qty > 0 AND margin_amount IS NOT NULL GROUP BY item_id, month
),
shifted AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM items)
SELECT month, coalesce(sum(was.margin), 0) AS previous_margin,
       coalesce(sum((this.q - was.q) * (was.p - was.c)), 0) AS volume_effect,
       coalesce(sum(this.q * (this.p - was.p)), 0) AS price_effect,
       coalesce(sum(this.q * (was.c - this.c)), 0) AS cost_effect,
       coalesce(sum(this.margin) FILTER (was.q IS NULL), 0) AS gained_margin,
       coalesce(sum(was.margin) FILTER (this.q IS NULL), 0) AS lost_margin,
       sum(this.margin) AS margin
FROM items AS this FULL JOIN shifted AS was USING (item_id, month)
GROUP BY month
HAVING count(this.q) > 0
