-- uses: rentals_with_copy, dim_customer, dim_film, dim_store, dim_staff
SELECT row_number() OVER (ORDER BY rental_id, film_key) AS rental_key, rental_id,
       coalesce(customer_key, 1) AS customer_key, coalesce(film_key, 1) AS film_key,
       coalesce(store_key, 1) AS store_key, coalesce(staff_key, 1) AS staff_key,
       strftime(rental_date, '%Y%m%d')::INT AS rental_date_key,
       strftime(return_date, '%Y%m%d')::INT AS return_date_key,
       days_out AS rental_duration_days,
       CASE WHEN coalesce(days_out, 0) > rental_duration THEN 1 ELSE 0 END AS is_late_return
FROM rentals_with_copy
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_film USING (film_id)
LEFT JOIN dim_store USING (store_id)
LEFT JOIN dim_staff USING (staff_id)
