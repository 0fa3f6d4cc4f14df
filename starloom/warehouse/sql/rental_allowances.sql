-- uses: rentals_with_copy
SELECT rental_id, rental_duration, max(category_id) AS category_id
FROM rentals_with_copy r
LEFT JOIN films f ON f.film_id = r.film_id
LEFT JOIN film_categories c ON c.film_id = f.film_id
GROUP BY ALL
