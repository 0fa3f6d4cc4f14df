-- uses: payments_with_copy
WITH months AS (
    SELECT store_id, date_trunc('month', payment_date)::DATE AS month_start, sum(amount)::DECIMAL(18,2) AS revenue
    FROM payments_with_copy
    WHERE year(payment_date) BETWEEN 2005 AND 2026
    GROUP BY ALL
)
SELECT m.*, coalesce(a.revenue, 0) AS previous_month_revenue, coalesce(b.revenue, 0) AS previous_year_revenue,
       CASE WHEN a.revenue > 0 THEN (m.revenue - a.revenue)::DOUBLE / a.revenue END AS month_growth,
       CASE WHEN b.revenue > 0 THEN (m.revenue - b.revenue)::DOUBLE / b.revenue END AS year_growth,
       (sum(m.revenue) OVER (PARTITION BY m.store_id, year(m.month_start) ORDER BY m.month_start))::DECIMAL(18,2)
           AS year_to_date
FROM months m
LEFT JOIN months a ON a.store_id IS NOT DISTINCT FROM m.store_id AND a.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months b ON b.store_id IS NOT DISTINCT FROM m.store_id AND b.month_start = m.month_start - INTERVAL 1 YEAR
