-- uses: dim_customer, checked_rows, published_payments
WITH latest AS (
    SELECT customer_id, last(op ORDER BY changed_at, change_id) = 'D' AS gone FROM customer_changes GROUP BY ALL
), takings AS (
    SELECT customer_key, sum(amount) AS total FROM published_payments GROUP BY ALL
)
SELECT customer_key, customer_id, if(gone, 'Unknown', first_name) AS first_name,
       if(gone, 'Unknown', last_name) AS last_name, if(gone, '', email) AS email, active_status,
       if(gone, 'Unknown', address) AS address, if(gone, '', district) AS district, city, country,
       loaded AS published, gone IS TRUE AS erased, coalesce(total, 0)::DECIMAL(18,2) AS revenue
FROM dim_customer
JOIN checked_rows ON table_name = 'dim_customer' AND row_key = customer_key
LEFT JOIN latest USING (customer_id)
LEFT JOIN takings USING (customer_key)
