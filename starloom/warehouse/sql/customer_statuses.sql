SELECT customer_id, active, CASE WHEN active = 1 THEN 'Active' ELSE 'Inactive' END AS active_status FROM customers
