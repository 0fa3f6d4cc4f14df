SELECT table_name, lag(id) OVER (PARTITION BY table_name ORDER BY id) + 1 AS first_missing_id,
       id - 1 AS last_missing_id, (id::HUGEINT - first_missing_id)::DECIMAL(20,0) AS missing_count
FROM (SELECT 'rentals' AS table_name, rental_id AS id FROM rentals
      UNION ALL SELECT 'payments', payment_id FROM payments)
QUALIFY missing_count > 0
