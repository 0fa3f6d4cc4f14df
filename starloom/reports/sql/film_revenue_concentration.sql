-- uses: film_performance
WITH ranked AS (
    SELECT film_id, revenue, row_number() OVER chart AS place,
           (sum(revenue) OVER chart)::DECIMAL(18,2) AS cumulative_revenue, sum(revenue) OVER () AS whole
    FROM film_performance
    WINDOW chart AS (ORDER BY revenue DESC, film_id)
)
SELECT * EXCLUDE (whole), CASE WHEN whole > 0 THEN cumulative_revenue::DOUBLE / whole END AS cumulative_share,
       CASE WHEN whole > 0 AND cumulative_revenue - revenue < 0.80 * whole THEN 'A'
            WHEN whole > 0 AND cumulative_revenue - revenue < 0.95 * whole THEN 'B' ELSE 'C' END AS tier
FROM ranked
