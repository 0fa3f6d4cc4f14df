-- uses: dim_customer
SELECT rental_id, customer_id, coalesce(customer_key, 1) AS customer_key
FROM rentals
LEFT JOIN dim_customer USING (customer_id)
