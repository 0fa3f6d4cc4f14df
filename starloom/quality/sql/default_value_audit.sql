-- uses: film_category_rows
WITH given AS (
    SELECT 'dim_customer' AS table_name, unnest(['email', 'district']) AS column_name,
           unnest([email = '', district = '']) AS is_default
    FROM customers LEFT JOIN addresses USING (address_id)
    UNION ALL
    SELECT 'dim_staff', 'email', email = '' FROM staff
    UNION ALL
    SELECT 'dim_store', unnest(['district', 'manager_name']),
           unnest([district = '', first_name || ' ' || last_name = 'Unknown'])
    FROM stores LEFT JOIN addresses USING (address_id) LEFT JOIN staff ON staff_id = manager_staff_id
    UNION ALL
    SELECT 'dim_film', unnest(['description', 'release_year', 'length', 'rating', 'category_name']),
           unnest([description = '', release_year = 0, length = 0, rating = 'G', category_name = 'Unknown'])
    FROM films JOIN film_category_rows USING (film_id)
)
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (is_default IS NULL) AS filled_rows,
       count(*) FILTER (is_default) AS genuine_rows
FROM given
GROUP BY ALL
