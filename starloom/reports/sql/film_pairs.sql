-- uses: basket_films
SELECT a.film_id, b.film_id AS other_film_id, count(*) AS together_count
FROM basket_films a
JOIN basket_films b ON a.basket = b.basket AND a.film_id <> b.film_id
GROUP BY ALL
