-- uses: dim_film
SELECT film_key, film_id FROM dim_film
