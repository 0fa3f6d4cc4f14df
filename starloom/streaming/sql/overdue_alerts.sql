-- uses: rentals_with_copy
SELECT rental_id, customer_id, film_id, store_id, rental_date + to_days(rental_duration + 1) AS deadline
FROM rentals_with_copy
JOIN films USING (film_id)
WHERE deadline < (SELECT greatest(max(rental_date), max(return_date)) FROM rentals)
  AND NOT coalesce(return_date < deadline, false)
