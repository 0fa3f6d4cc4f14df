-- uses: checked_cells
SELECT table_name, column_name, row_key,
       'dim_' || string_split(column_name, '_')[-2] AS parent_table, try_cast(value AS BIGINT) AS parent_key
FROM checked_cells
WHERE prefix(table_name, 'fact_')
  AND column_name IN ('customer_key', 'film_key', 'store_key', 'staff_key', 'rental_date_key', 'payment_date_key')
