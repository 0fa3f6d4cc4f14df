-- uses: rentals_with_copy, rental_date_keys, rental_late_flags
SELECT rental_id, customer_id, film_id, store_id, rental_date_key, return_date_key, rental_duration_days, is_late_return
FROM rentals_with_copy
JOIN rental_date_keys USING (rental_id)
JOIN rental_late_flags USING (rental_id)
