SELECT rental_id, strftime(rental_date, '%Y%m%d')::INT AS rental_date_key,
       strftime(return_date, '%Y%m%d')::INT AS return_date_key
FROM rentals
