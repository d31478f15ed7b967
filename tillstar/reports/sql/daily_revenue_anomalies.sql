-- Amounts are in quarter cents, so that both medians are whole numbers.
WITH days AS (
    SELECT date_key, category_group, category, net_revenue, (net_revenue * 400)::HUGEINT AS amount,
           list_sort(list(amount) OVER (
               PARTITION BY category_group, category ORDER BY date_key ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
           )) AS baseline
    FROM {daily_sales_summary}
    WHERE date_key IS NOT NULL AND net_revenue IS NOT NULL
),
centred AS (SELECT *, (baseline[14] + baseline[15]) // 2 AS middle FROM days WHERE len(baseline) = 28),
measured AS (SELECT *, list_sort([abs(value - middle) FOR value IN baseline]) AS distances FROM centred),
judged AS (SELECT *, (distances[14] + distances[15]) // 2 AS spread FROM measured)
SELECT date_key, category_group, category, net_revenue, middle / 400 AS baseline_median,
       spread / 400 AS baseline_spread, (amount - middle) / spread AS score
FROM judged
WHERE spread > 0 AND abs(amount - middle) > 5 * spread
