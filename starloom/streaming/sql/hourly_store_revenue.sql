-- uses: payments_with_copy
SELECT store_id, date_trunc('hour', payment_date) AS hour_start, count(*) AS payment_count,
       sum(amount)::DECIMAL(18,2) AS revenue
FROM payments_with_copy
GROUP BY ALL
