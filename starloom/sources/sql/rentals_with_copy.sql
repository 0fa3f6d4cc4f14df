-- Every rental with the film and store of its copy and its whole days out.
SELECT r.*, i.film_id, i.store_id,
       (return_date::DATE - rental_date::DATE - (return_date::TIME < rental_date::TIME)::INT)::INT AS days_out
FROM rentals r
LEFT JOIN inventory i USING (inventory_id)
