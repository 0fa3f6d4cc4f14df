-- uses: published_payments, published_rentals, dim_date, dim_customer, dim_store, dim_film, dim_staff
SELECT rental_key, rental_id, customer_id, c.country AS customer_country, title, category_name, s.store_id,
       s.city AS store_city, staff_id, rented.full_date AS rental_day, rented.day_of_week AS rental_weekday,
       returned.full_date AS return_day, max(paying.full_date) AS last_payment_day, is_late_return,
       coalesce(sum(amount), 0)::DECIMAL(18,2) AS paid
FROM published_rentals
JOIN dim_customer c USING (customer_key)
JOIN dim_film USING (film_key)
JOIN dim_store s USING (store_key)
JOIN dim_staff USING (staff_key)
JOIN dim_date rented ON rented.date_key = rental_date_key
LEFT JOIN dim_date returned ON returned.date_key = return_date_key
LEFT JOIN published_payments USING (rental_key)
LEFT JOIN dim_date paying ON paying.date_key = payment_date_key
GROUP BY ALL
