-- uses: fact_rental, fact_payment
WITH repeated AS (
    SELECT 'fact_rental' AS table_name, rental_id, rental_date AS time, NULL AS amount, count(*) AS n
    FROM rentals JOIN fact_rental USING (rental_id) GROUP BY ALL
    UNION ALL
    SELECT 'fact_payment', payment_id, payment_date, p.amount, count(*)
    FROM payments p JOIN fact_payment USING (payment_id) GROUP BY ALL
)
SELECT table_name, date_trunc('month', time)::DATE AS month_start, count(*) AS source_rows, sum(n)::BIGINT AS fact_rows,
       sum(amount)::DECIMAL(18,2) AS source_amount, sum(amount * n)::DECIMAL(18,2) AS fact_amount,
       count(*) = sum(n) AS balanced
FROM repeated
GROUP BY ALL
