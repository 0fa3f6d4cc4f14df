-- uses: published_payments, published_rentals, dim_film
WITH shown AS (
    SELECT * FROM dim_film SEMI JOIN checked_rows ON table_name = 'dim_film' AND row_key = film_key AND loaded
), trade AS (
    SELECT film_id, category_name, count(*) AS lent, count(DISTINCT store_key) AS shops,
           count(*) FILTER (is_late_return = 1) AS late, avg(rental_duration_days) AS mean_days_out
    FROM (
        SELECT DISTINCT film_id, category_name, rental_id, store_key, is_late_return, rental_duration_days
        FROM shown JOIN published_rentals USING (film_key)
        WHERE rental_date_key BETWEEN 20260401 AND 20260930
    )
    GROUP BY ALL
), takings AS (
    SELECT film_id, category_name, sum(amount) AS paid
    FROM (
        SELECT DISTINCT film_id, category_name, payment_id, amount
        FROM shown JOIN published_rentals USING (film_key) JOIN published_payments USING (rental_key)
        WHERE payment_date_key BETWEEN 20260401 AND 20260930
    )
    GROUP BY ALL
)
SELECT film_id, category_name, title, coalesce(lent, 0) AS rental_count, coalesce(shops, 0) AS store_count,
       coalesce(late, 0) AS late_count, mean_days_out, coalesce(paid, 0)::DECIMAL(18,2) AS revenue,
       rank() OVER (PARTITION BY category_name ORDER BY coalesce(paid, 0) DESC) AS category_rank
FROM (SELECT DISTINCT film_id, category_name, title FROM shown)
LEFT JOIN trade USING (film_id, category_name)
LEFT JOIN takings USING (film_id, category_name)
