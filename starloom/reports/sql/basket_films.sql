SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, staff_id, rental_date) AS basket, film_id
FROM rentals
JOIN inventory USING (inventory_id)
