SELECT customer_id, coalesce(first_name || ' ' || last_name, 'Unknown') AS full_name FROM customers
