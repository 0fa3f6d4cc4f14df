WITH in_force AS (
    SELECT payment_id, p.customer_id, amount, change_id,
           CASE WHEN op = 'D' THEN 'deleted' WHEN op IS NOT NULL THEN 'changed'
                WHEN o.customer_id IS NOT NULL THEN 'original' ELSE 'unknown' END AS basis,
           CASE basis WHEN 'changed' THEN c.address_id WHEN 'original' THEN o.address_id END AS address_id
    FROM payments p
    LEFT JOIN customers o ON o.customer_id = p.customer_id
    LEFT JOIN customer_changes c ON c.customer_id = p.customer_id AND changed_at <= payment_date
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT payment_id, customer_id, amount::DECIMAL(18,2) AS amount, basis, change_id, address_id, city
FROM in_force
LEFT JOIN addresses USING (address_id)
LEFT JOIN cities USING (city_id)
