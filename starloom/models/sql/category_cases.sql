SELECT film_id, min(category_id) AS category_id
FROM films
LEFT JOIN film_categories USING (film_id)
WHERE description <> ''
GROUP BY ALL
HAVING count(DISTINCT category_id) = 0 OR (count(DISTINCT category_id) = 1 AND film_id % 5 = 0)
