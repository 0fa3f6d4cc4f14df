-- uses: rentals_with_copy
SELECT column_name, id_value, count(*) AS rental_count
FROM rentals_with_copy UNPIVOT (id_value FOR column_name IN (customer_id, staff_id, film_id, store_id))
GROUP BY ALL
