SELECT film_id, store_id, count(*) AS copy_count, count(rental_id) - count(return_date) AS out_count,
       copy_count - out_count AS available_count, max(rental_date) AS last_rented
FROM inventory
LEFT JOIN (SELECT * FROM rentals
           QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC) = 1)
     USING (inventory_id)
GROUP BY film_id, store_id
