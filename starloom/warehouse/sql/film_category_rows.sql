SELECT film_id, category_id, name AS category_name
FROM films
LEFT JOIN film_categories USING (film_id)
LEFT JOIN lookup_names ON kind = 'category' AND lookup_id = category_id
