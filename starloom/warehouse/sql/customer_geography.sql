-- uses: places
SELECT customer_id, address, district, city, country FROM customers LEFT JOIN places USING (address_id)
