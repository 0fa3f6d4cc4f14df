-- uses: rentals_with_copy
SELECT h.store_id, hour_of_day,
       count(*) FILTER (isodow(rental_date) = 1) AS monday, count(*) FILTER (isodow(rental_date) = 2) AS tuesday,
       count(*) FILTER (isodow(rental_date) = 3) AS wednesday, count(*) FILTER (isodow(rental_date) = 4) AS thursday,
       count(*) FILTER (isodow(rental_date) = 5) AS friday, count(*) FILTER (isodow(rental_date) = 6) AS saturday,
       count(*) FILTER (isodow(rental_date) = 7) AS sunday
FROM (SELECT store_id, unnest(range(24))::INT AS hour_of_day FROM rentals_with_copy GROUP BY store_id) h
LEFT JOIN rentals_with_copy r ON r.store_id IS NOT DISTINCT FROM h.store_id AND hour(rental_date) = hour_of_day
GROUP BY ALL
