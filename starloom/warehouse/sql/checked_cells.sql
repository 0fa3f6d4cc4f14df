-- Every value of the seven tables with the rules that its column name implies.
-- uses: dim_date, dim_customer, dim_film, dim_store, dim_staff, fact_rental, fact_payment
WITH as_json AS (
    SELECT 'dim_date' AS table_name, date_key::BIGINT AS row_key, to_json(t) AS content FROM dim_date t
    UNION ALL SELECT 'dim_customer', customer_key, to_json(t) FROM dim_customer t
    UNION ALL SELECT 'dim_film', film_key, to_json(t) FROM dim_film t
    UNION ALL SELECT 'dim_store', store_key, to_json(t) FROM dim_store t
    UNION ALL SELECT 'dim_staff', staff_key, to_json(t) FROM dim_staff t
    UNION ALL SELECT 'fact_rental', rental_key, to_json(t) FROM fact_rental t
    UNION ALL SELECT 'fact_payment', payment_key, to_json(t) FROM fact_payment t
), cells AS (
    SELECT table_name, row_key, unnest(json_keys(content)) AS column_name,
           unnest(json_extract_string(content, '$.*')) AS value,
           generate_subscripts(json_keys(content), 1) AS column_number
    FROM as_json
)
SELECT *,
       column_name NOT IN ('email', 'description', 'release_year', 'length', 'rating', 'return_date_key',
                           'rental_duration_days', 'is_late_return')
           AND (table_name, column_name) <> ('fact_payment', 'rental_key') AS required,
       suffix(column_name, '_id') AS optional_bound,
       CASE WHEN column_name IN ('day_of_week', 'active_status', 'rating') THEN length(coalesce(value, '')) > 10
            WHEN column_name = 'month_name' THEN length(coalesce(value, '')) > 15
            WHEN column_name IN ('district', 'language') THEN length(coalesce(value, '')) > 20
            WHEN column_name = 'category_name' THEN length(coalesce(value, '')) > 25
            WHEN column_name IN ('first_name', 'last_name') THEN length(coalesce(value, '')) > 45
            WHEN column_name IN ('email', 'address', 'city', 'country') THEN length(coalesce(value, '')) > 50
            WHEN column_name = 'manager_name' THEN length(value) > 90
            WHEN column_name = 'title' THEN length(value) > 128
            WHEN column_name = 'description' THEN strlen(value) > 65535
            WHEN column_name = 'release_year' THEN value::INT <> 0 AND value::INT NOT BETWEEN 1901 AND 2155
            WHEN column_name IN ('rental_duration', 'store_id', 'staff_id') THEN value::BIGINT NOT BETWEEN 0 AND 255
            WHEN column_name IN ('length', 'customer_id', 'film_id', 'payment_id')
                THEN value::BIGINT NOT BETWEEN 0 AND 65535
            WHEN column_name = 'rental_id' THEN value::BIGINT NOT BETWEEN -2147483648 AND 2147483647
            WHEN column_name = 'amount' THEN abs(value::DECIMAL(18,2)) > 999.99
       END AS out_of_bounds
FROM cells
