-- uses: places
SELECT row_number() OVER (ORDER BY s.store_id) AS store_key, s.store_id,
       coalesce(m.first_name || ' ' || m.last_name, 'Unknown') AS manager_name,
       address, coalesce(district, '') AS district, city, country
FROM stores s
LEFT JOIN staff m ON m.staff_id = s.manager_staff_id
LEFT JOIN places p ON p.address_id = s.address_id
