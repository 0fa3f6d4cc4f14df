-- uses: latest_details, latest_edits, places
WITH states AS (
    SELECT * FROM latest_details
    UNION ALL BY NAME
    SELECT * FROM customers ANTI JOIN latest_details USING (customer_id)
), arrivals AS (
    SELECT customer_id, min(batch) AS batch
    FROM (SELECT customer_id, year(logged_at) AS batch FROM customer_changes WHERE op <> 'D'
          UNION ALL SELECT customer_id, -1000000 FROM customers)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY batch, customer_id) AS customer_key, customer_id, first_name, last_name,
       coalesce(email, '') AS email, CASE WHEN active = 1 THEN 'Active' ELSE 'Inactive' END AS active_status,
       address, coalesce(district, '') AS district, city, country,
       customer_id IN (SELECT customer_id FROM latest_edits WHERE op = 'D') AS deleted
FROM states
JOIN arrivals USING (customer_id)
LEFT JOIN places USING (address_id)
