-- uses: latest_details
WITH seen AS (
    SELECT customer_id, min(time) AS first_seen, count(*) FILTER (is_rental) AS rental_count,
           count(*) FILTER (NOT is_rental) AS payment_count
    FROM (SELECT customer_id, rental_date AS time, true AS is_rental FROM rentals
          UNION ALL SELECT customer_id, payment_date, false FROM payments) facts
    ANTI JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT (SELECT count(*) FROM customers) + row_number() OVER (ORDER BY customer_id) AS customer_key, seen.*,
       change_id IS NOT NULL AS completed,
       CASE WHEN completed THEN first_name ELSE 'Unknown' END AS first_name,
       CASE WHEN completed THEN last_name ELSE 'Unknown' END AS last_name
FROM seen
LEFT JOIN latest_details USING (customer_id)
