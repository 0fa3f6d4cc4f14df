-- uses: basket_films, film_pairs
WITH held AS (SELECT film_id, count(*) AS baskets FROM basket_films GROUP BY ALL)
SELECT p.film_id, row_number() OVER (PARTITION BY p.film_id ORDER BY together_count DESC, other_film_id)::INT AS place,
       other_film_id, together_count, together_count / own.baskets AS confidence,
       confidence / (other.baskets / (SELECT max(basket) FROM basket_films)) AS lift
FROM film_pairs p
JOIN held own ON own.film_id = p.film_id
JOIN held other ON other.film_id = other_film_id
QUALIFY place <= 5
