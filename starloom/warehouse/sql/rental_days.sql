SELECT rental_id, rental_date AS rented_at, return_date AS returned_at,
       rental_date::DATE AS rental_day, return_date::DATE AS return_day
FROM rentals
