-- uses: rentals_with_copy
WITH used AS (
    SELECT 'fact_rental' AS table_name, unnest(['customer_key', 'film_key', 'store_key', 'staff_key']) AS column_name,
           unnest([customer_id, film_id, store_id, staff_id]) AS id, NULL AS amount
    FROM rentals_with_copy
    UNION ALL
    SELECT 'fact_payment', unnest(['customer_key', 'staff_key']), unnest([customer_id, staff_id]), amount FROM payments
), known AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY id) AS position
    FROM (SELECT 'customer_key' AS column_name, customer_id AS id FROM customers
          UNION ALL SELECT 'film_key', film_id FROM films
          UNION ALL SELECT 'store_key', store_id FROM stores
          UNION ALL SELECT 'staff_key', staff_id FROM staff)
)
SELECT table_name, column_name, count(*) AS source_rows, count(*) FILTER (position IS NULL) AS fallback_rows,
       count(*) FILTER (position = 1) AS genuine_rows,
       sum(amount * (position IS NULL)::INT)::DECIMAL(18,2) AS fallback_amount
FROM used
LEFT JOIN known USING (column_name, id)
GROUP BY ALL
