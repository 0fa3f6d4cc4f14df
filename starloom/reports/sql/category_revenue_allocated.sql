-- uses: payments_with_copy
SELECT year(payment_date)::INT AS year, category_id, coalesce(name, 'Unknown') AS category_name,
       count(*) AS payment_count, sum(amount)::DECIMAL(18,2) AS full_revenue,
       sum(amount::DOUBLE / categories) AS allocated_revenue
FROM (SELECT *, count(*) OVER (PARTITION BY payment_id) AS categories
      FROM payments_with_copy LEFT JOIN (SELECT DISTINCT * FROM film_categories) USING (film_id))
LEFT JOIN lookup_names ON kind = 'category' AND lookup_id = category_id
GROUP BY ALL
