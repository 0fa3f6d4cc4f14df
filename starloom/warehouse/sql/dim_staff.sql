SELECT row_number() OVER (ORDER BY staff_id) AS staff_key, staff_id, first_name, last_name,
       coalesce(email, '') AS email, store_id,
       CASE WHEN active = 1 THEN 'Active' ELSE 'Inactive' END AS active_status
FROM staff
