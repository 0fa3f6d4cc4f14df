-- uses: rentals_with_copy
SELECT rental_id, customer_id, coalesce(email, '') AS email, store_id, title,
       ((epoch_us(TIMESTAMP '2027-01-01') - epoch_us(rental_date)) // 86400000000 - rental_duration)::INT
           AS days_overdue,
       CASE WHEN days_overdue > 90 THEN '91+' WHEN days_overdue > 30 THEN '31-90'
            WHEN days_overdue > 7 THEN '8-30' ELSE '1-7' END AS age_band,
       replacement_cost
FROM rentals_with_copy
JOIN films USING (film_id)
LEFT JOIN customers USING (customer_id)
WHERE rental_date < '2027-01-01' AND coalesce(return_date > '2027-01-01', true) AND days_overdue >= 1
