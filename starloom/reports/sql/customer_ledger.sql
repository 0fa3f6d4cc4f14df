SELECT payment_id, customer_id, payment_date, amount::DECIMAL(18,2) AS amount, row_number() OVER ledger AS line_number,
       (sum(amount) OVER ledger)::DECIMAL(18,2) AS running_total, lag(payment_date) OVER ledger AS previous_payment_date
FROM payments
WINDOW ledger AS (PARTITION BY customer_id ORDER BY payment_date, payment_id)
