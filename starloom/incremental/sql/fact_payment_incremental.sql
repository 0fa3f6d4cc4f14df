-- uses: dim_customer, dim_staff, rental_keys
SELECT row_number() OVER (ORDER BY load_run, payment_id) AS payment_key, payment_id,
       coalesce(customer_key, 1) AS customer_key, coalesce(staff_key, 1) AS staff_key, rental_key,
       strftime(payment_date, '%Y%m%d')::INT AS payment_date_key, amount::DECIMAL(18,2) AS amount, load_run
FROM (SELECT *, 1 + (last_update >= '2026-01-01')::INT + (last_update >= '2026-12-01')::INT AS load_run FROM payments)
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_staff USING (staff_id)
LEFT JOIN rental_keys USING (rental_id)
