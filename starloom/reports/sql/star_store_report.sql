-- uses: published_payments, published_rentals, dim_store
WITH lent AS (
    SELECT DISTINCT rental_id, store_key, customer_key, return_date_key, is_late_return,
           rental_date_key BETWEEN 20260401 AND 20260930 AS now, rental_date_key BETWEEN 20250401 AND 20250930 AS earlier
    FROM published_rentals
), trade AS (
    SELECT store_key, count(*) FILTER (now) AS rentals, count(*) FILTER (earlier) AS prior_rentals,
           count(DISTINCT customer_key) FILTER (now) AS renters,
           count(DISTINCT customer_key) FILTER (now AND came_before) AS regulars,
           avg(is_late_return) FILTER (now AND return_date_key IS NOT NULL) AS late_rate
    FROM (SELECT *, bool_or(earlier) OVER (PARTITION BY store_key, customer_key) AS came_before FROM lent)
    GROUP BY ALL
), takings AS (
    SELECT store_key, sum(amount) FILTER (payment_date_key >= 20260401) AS paid,
           sum(amount) FILTER (payment_date_key <= 20250930) AS paid_before
    FROM (
        SELECT payment_id, payment_date_key, amount, max(store_key) AS store_key
        FROM published_payments LEFT JOIN published_rentals USING (rental_key)
        WHERE payment_date_key BETWEEN 20260401 AND 20260930 OR payment_date_key BETWEEN 20250401 AND 20250930
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT store_id, manager_name, city, coalesce(rentals, 0) AS rental_count, coalesce(renters, 0) AS customer_count,
       coalesce(regulars, 0) AS returning_count, late_rate, coalesce(paid, 0)::DECIMAL(18,2) AS revenue,
       coalesce(prior_rentals, 0) AS prior_rental_count, coalesce(paid_before, 0)::DECIMAL(18,2) AS prior_revenue
FROM (SELECT * FROM dim_store SEMI JOIN checked_rows ON table_name = 'dim_store' AND row_key = store_key AND loaded)
LEFT JOIN trade USING (store_key)
FULL JOIN takings USING (store_key)
