WITH observations AS (
    SELECT category_group, category, item_id, ln(sum(gross_price)::DOUBLE / sum(qty)) AS x, ln(sum(qty)) AS y
    FROM {counted_sales}
    WHERE category IS NOT NULL AND qty > 0 AND gross_price > 0
    GROUP BY category_group, category, item_id, month
),
centred AS (
    SELECT *, x - avg(x) OVER same_item AS dx, y - avg(y) OVER same_item AS dy
    FROM observations
    WINDOW same_item AS (PARTITION BY category_group, category, item_id)
)
SELECT category_group, category, count(DISTINCT item_id) AS item_count, count(*) AS observation_count,
       CASE WHEN sum(dx * dx) >= 0.000001 THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred
GROUP BY category_group, category
