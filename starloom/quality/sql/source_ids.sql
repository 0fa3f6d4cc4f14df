-- Every value of every id column of the operational tables.
SELECT 'lookup_names' AS table_name, 'lookup_id' AS column_name, lookup_id AS id FROM lookup_names
UNION ALL SELECT 'cities', unnest(['city_id', 'country_id']), unnest([city_id, country_id]) FROM cities
UNION ALL SELECT 'addresses', unnest(['address_id', 'city_id']), unnest([address_id, city_id]) FROM addresses
UNION ALL SELECT 'stores', unnest(['store_id', 'manager_staff_id', 'address_id']),
                 unnest([store_id, manager_staff_id, address_id]) FROM stores
UNION ALL SELECT 'staff', unnest(['staff_id', 'store_id', 'address_id']),
                 unnest([staff_id, store_id, address_id]) FROM staff
UNION ALL SELECT 'customers', unnest(['customer_id', 'address_id']), unnest([customer_id, address_id]) FROM customers
UNION ALL SELECT 'films', unnest(['film_id', 'language_id']), unnest([film_id, language_id]) FROM films
UNION ALL SELECT 'film_categories', unnest(['film_id', 'category_id']),
                 unnest([film_id, category_id]) FROM film_categories
UNION ALL SELECT 'inventory', unnest(['inventory_id', 'film_id', 'store_id']),
                 unnest([inventory_id, film_id, store_id]) FROM inventory
UNION ALL SELECT 'rentals', unnest(['rental_id', 'inventory_id', 'customer_id', 'staff_id']),
                 unnest([rental_id, inventory_id, customer_id, staff_id]) FROM rentals
UNION ALL SELECT 'payments', unnest(['payment_id', 'customer_id', 'staff_id', 'rental_id']),
                 unnest([payment_id, customer_id, staff_id, rental_id]) FROM payments
