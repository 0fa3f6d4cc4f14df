SELECT film_id, title, rental_duration AS days_allowed, rental_rate AS fee FROM films
