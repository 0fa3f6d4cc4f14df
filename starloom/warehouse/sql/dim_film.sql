-- uses: film_languages, film_category_rows
SELECT row_number() OVER (ORDER BY film_id, category_id) AS film_key, film_id, title,
       coalesce(description, '') AS description, coalesce(release_year, 0) AS release_year, language,
       rental_duration, rental_rate, coalesce(length, 0) AS length, replacement_cost,
       coalesce(rating, 'G') AS rating, coalesce(category_name, 'Unknown') AS category_name
FROM films
JOIN film_languages USING (film_id)
JOIN film_category_rows USING (film_id)
