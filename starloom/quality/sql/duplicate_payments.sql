WITH compared AS (
    SELECT *, lag(payment_id) OVER alike AS previous_payment_id,
           epoch_us(payment_date) - epoch_us(lag(payment_date) OVER alike) AS gap
    FROM payments
    WINDOW alike AS (PARTITION BY customer_id, staff_id, rental_id, amount ORDER BY payment_date, payment_id)
)
SELECT payment_id, previous_payment_id, customer_id, amount::DECIMAL(18,2) AS amount,
       (gap // 1000000)::INT AS gap_seconds
FROM compared
WHERE gap <= 60000000
