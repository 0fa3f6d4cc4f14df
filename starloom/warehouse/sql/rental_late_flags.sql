-- uses: rentals_with_copy
SELECT rental_id, days_out AS rental_duration_days, rental_duration,
       CASE WHEN coalesce(days_out, 0) > rental_duration THEN 1 ELSE 0 END AS is_late_return
FROM rentals_with_copy
LEFT JOIN films USING (film_id)
