-- uses: dim_customer, current_customers, places
WITH rebuilt AS (
    SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, * REPLACE (coalesce(district, '') AS district)
    FROM current_customers LEFT JOIN places USING (address_id)
), compared AS (
    SELECT customer_id, o.customer_key AS old_key, n.customer_key AS new_key,
           concat_ws(',',
               CASE WHEN o.first_name IS DISTINCT FROM n.first_name THEN 'first_name' END,
               CASE WHEN o.last_name IS DISTINCT FROM n.last_name THEN 'last_name' END,
               CASE WHEN o.email IS DISTINCT FROM n.email THEN 'email' END,
               CASE WHEN o.active_status IS DISTINCT FROM n.active_status THEN 'active_status' END,
               CASE WHEN o.address IS DISTINCT FROM n.address THEN 'address' END,
               CASE WHEN o.district IS DISTINCT FROM n.district THEN 'district' END,
               CASE WHEN o.city IS DISTINCT FROM n.city THEN 'city' END,
               CASE WHEN o.country IS DISTINCT FROM n.country THEN 'country' END) AS differing
    FROM dim_customer o FULL JOIN rebuilt n USING (customer_id)
)
SELECT customer_id,
       CASE WHEN old_key IS NULL THEN 'added' WHEN new_key IS NULL THEN 'removed'
            WHEN differing <> '' THEN 'changed' WHEN old_key <> new_key THEN 'rekeyed' END AS difference,
       old_key, new_key, CASE WHEN difference = 'changed' THEN differing END AS changed_columns
FROM compared
WHERE difference IS NOT NULL
