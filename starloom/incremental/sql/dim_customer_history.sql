WITH events AS (
    (SELECT * FROM customer_changes
     QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1)
    UNION ALL BY NAME
    SELECT *, 'I' AS op FROM customers
), turns AS (
    SELECT *, CASE WHEN op <> 'D' THEN json_array(first_name, last_name, email, active, address_id)::TEXT END AS state
    FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
), closed AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST) AS valid_to FROM turns
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)::INT AS version_number,
       first_name, last_name, email, active, address_id, changed_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM closed
WHERE op <> 'D'
