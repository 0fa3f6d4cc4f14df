WITH counted AS (
    SELECT 'cities' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM cities
    UNION ALL BY NAME
    SELECT 'addresses' AS table_name, count(*) AS row_count, count(COLUMNS(lambda c: c <> 'location')) FROM addresses
    UNION ALL BY NAME
    SELECT 'stores' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM stores
    UNION ALL BY NAME
    SELECT 'staff' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM staff
    UNION ALL BY NAME
    SELECT 'customers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM customers
    UNION ALL BY NAME
    SELECT 'films' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM films
    UNION ALL BY NAME
    SELECT 'film_categories' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM film_categories
    UNION ALL BY NAME
    SELECT 'inventory' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM inventory
    UNION ALL BY NAME
    SELECT 'rentals' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM rentals
    UNION ALL BY NAME
    SELECT 'payments' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM payments
    UNION ALL BY NAME
    SELECT table_name, count(kind) AS row_count, count(COLUMNS(* EXCLUDE (table_name, kind)))
    FROM (VALUES ('country'), ('language'), ('category')) AS kinds(table_name)
    LEFT JOIN lookup_names ON kind = table_name
    GROUP BY table_name
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM counted UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
