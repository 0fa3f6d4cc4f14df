-- uses: rejected_rows, foreign_key_values, fact_payment
WITH members AS (
    SELECT table_name, row_key, source_id, count(*)::INT AS broken_rules FROM rejected_rows
    WHERE prefix(table_name, 'dim_')
    GROUP BY ALL
)
SELECT m.*, count(*) FILTER (f.table_name = 'fact_rental') AS lost_rentals, count(payment_key) AS lost_payments,
       coalesce(sum(amount), 0)::DECIMAL(18,2) AS lost_revenue
FROM members m
LEFT JOIN foreign_key_values f ON parent_table = m.table_name AND parent_key = m.row_key
LEFT JOIN fact_payment ON payment_key = CASE WHEN f.table_name = 'fact_payment' THEN f.row_key END
GROUP BY ALL
