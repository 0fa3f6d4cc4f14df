-- uses: places
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, first_name, last_name,
       coalesce(email, '') AS email, CASE WHEN active = 1 THEN 'Active' ELSE 'Inactive' END AS active_status,
       address, coalesce(district, '') AS district, city, country
FROM customers
LEFT JOIN places USING (address_id)
