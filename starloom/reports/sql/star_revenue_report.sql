-- uses: published_payments, published_rentals, dim_date, dim_store, dim_film
SELECT year, quarter, store_id, category_name, count(*) AS payment_rows, sum(amount)::DECIMAL(18,2) AS revenue,
       coalesce(sum(amount) FILTER (is_late_return = 1), 0)::DECIMAL(18,2) AS late_revenue,
       count(DISTINCT p.customer_key) AS customer_count
FROM published_payments p
JOIN dim_date ON date_key = payment_date_key
LEFT JOIN published_rentals USING (rental_key)
LEFT JOIN dim_store USING (store_key)
LEFT JOIN dim_film USING (film_key)
GROUP BY ALL
