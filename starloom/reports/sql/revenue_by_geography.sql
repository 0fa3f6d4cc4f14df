WITH placed AS (
    SELECT unnest(['city', 'country', 'total']) AS geo_level, customer_id, amount, c.city_id, city, country_id, name
    FROM payments
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN addresses a USING (address_id)
    LEFT JOIN cities c ON c.city_id = a.city_id
    LEFT JOIN lookup_names ON kind = 'country' AND lookup_id = country_id
)
SELECT geo_level, CASE WHEN geo_level <> 'total' THEN country_id END AS country_id,
       CASE WHEN geo_level = 'city' THEN city_id END AS city_id,
       CASE WHEN geo_level <> 'total' THEN name END AS country, CASE WHEN geo_level = 'city' THEN city END AS city,
       count(*) AS payment_count, count(DISTINCT customer_id) AS customer_count, sum(amount)::DECIMAL(18,2) AS revenue
FROM placed
GROUP BY ALL
