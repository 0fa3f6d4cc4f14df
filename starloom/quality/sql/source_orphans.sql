-- uses: source_ids
WITH known AS (
    SELECT kind || '_id' AS column_name, lookup_id AS id FROM lookup_names
    WHERE kind IN ('country', 'language', 'category')
    UNION ALL SELECT 'city_id', city_id FROM cities
    UNION ALL SELECT 'address_id', address_id FROM addresses
    UNION ALL SELECT 'store_id', store_id FROM stores
    UNION ALL SELECT unnest(['staff_id', 'manager_staff_id']), staff_id FROM staff
    UNION ALL SELECT 'customer_id', customer_id FROM customers
    UNION ALL SELECT 'film_id', film_id FROM films
    UNION ALL SELECT 'inventory_id', inventory_id FROM inventory
    UNION ALL SELECT 'rental_id', rental_id FROM rentals
)
SELECT table_name, column_name, id AS missing_id, count(*) AS row_count
FROM source_ids
ANTI JOIN known USING (column_name, id)
WHERE id IS NOT NULL AND column_name NOT IN ('lookup_id', 'payment_id')
GROUP BY ALL
