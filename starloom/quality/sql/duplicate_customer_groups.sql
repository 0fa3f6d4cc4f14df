WITH RECURSIVE compared AS (
    SELECT customer_id, address_id, nullif(lower(trim(email, ' ')), '') AS email,
           nullif(lower(trim(first_name, ' ')), '') AS first_name, nullif(lower(trim(last_name, ' ')), '') AS last_name
    FROM customers
), links AS (
    SELECT a.customer_id, b.customer_id AS other_id FROM compared a JOIN compared b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id FROM compared a JOIN compared b USING (first_name, last_name, address_id)
), reached AS (
    SELECT customer_id, customer_id AS member_id FROM customers
    UNION
    SELECT r.customer_id, other_id FROM reached r JOIN links l ON l.customer_id = member_id
)
SELECT r.customer_id, min(member_id) AS person_id, count(DISTINCT member_id) AS account_count,
       coalesce(sum(amount), 0)::DECIMAL(18,2) AS person_revenue
FROM reached r
LEFT JOIN payments p ON p.customer_id = member_id
GROUP BY ALL
