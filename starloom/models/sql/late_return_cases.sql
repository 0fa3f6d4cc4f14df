-- uses: rentals_with_copy
SELECT rental_id, (days_out > rental_duration)::INT AS is_late_return
FROM rentals_with_copy
JOIN films USING (film_id)
WHERE return_date IS NOT NULL AND rental_date >= '2026-01-01'
