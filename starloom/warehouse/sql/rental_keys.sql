SELECT row_number() OVER (ORDER BY rental_id) AS rental_key, rental_id
FROM rentals
