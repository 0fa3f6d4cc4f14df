-- uses: rentals_with_copy
SELECT rental_id, inventory_id, film_id, store_id FROM rentals_with_copy
