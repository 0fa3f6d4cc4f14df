-- uses: dim_customer, dim_staff, fact_rental
SELECT row_number() OVER (ORDER BY payment_id, rental_key) AS payment_key, payment_id,
       coalesce(c.customer_key, 1) AS customer_key, coalesce(s.staff_key, 1) AS staff_key, rental_key,
       strftime(payment_date, '%Y%m%d')::INT AS payment_date_key, amount::DECIMAL(18,2) AS amount
FROM payments p
LEFT JOIN dim_customer c USING (customer_id)
LEFT JOIN dim_staff s USING (staff_id)
LEFT JOIN fact_rental r ON r.rental_id = coalesce(p.rental_id, -1)
