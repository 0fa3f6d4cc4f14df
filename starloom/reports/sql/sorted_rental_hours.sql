-- uses: rentals_with_copy
SELECT store_id, list_sort(list((epoch_us(return_date) - epoch_us(rental_date)) / 3.6e9)) AS hours
FROM rentals_with_copy
WHERE return_date IS NOT NULL
GROUP BY ALL
