-- uses: rentals_with_copy
SELECT DISTINCT customer_id, film_id, rental_date < '2026-07-01' AS in_history
FROM rentals_with_copy
JOIN films USING (film_id)
