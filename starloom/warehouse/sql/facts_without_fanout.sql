-- uses: rental_keys, fact_rental
SELECT row_number() OVER (ORDER BY payment_id) AS payment_key, payment_id, rental_key, film_key,
       amount::DECIMAL(18,2) AS amount
FROM payments p
LEFT JOIN rental_keys k ON k.rental_id = coalesce(p.rental_id, -1)
LEFT JOIN (SELECT rental_id, min(film_key) AS film_key FROM fact_rental GROUP BY ALL) f ON f.rental_id = k.rental_id
