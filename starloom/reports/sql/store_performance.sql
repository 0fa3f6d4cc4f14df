-- uses: rentals_with_copy, payments_with_copy
SELECT s.store_id, count(inventory_id) AS copy_count, count(rental_id) AS rental_count,
       count(rental_id) - count(return_date) AS open_count, count(DISTINCT customer_id) AS customer_count,
       count(amount) AS payment_count, coalesce(sum(amount), 0)::DECIMAL(18,2) AS revenue
FROM (SELECT store_id, inventory_id FROM inventory
      UNION ALL BY NAME SELECT store_id, rental_id, return_date, customer_id FROM rentals_with_copy
      UNION ALL BY NAME SELECT store_id, amount FROM payments_with_copy) activity
FULL JOIN stores s ON s.store_id = activity.store_id
GROUP BY ALL
