-- Every payment with the film and store of its rental's copy.
SELECT p.*, i.film_id, i.store_id
FROM payments p
LEFT JOIN rentals r ON r.rental_id = p.rental_id
LEFT JOIN inventory i USING (inventory_id)
