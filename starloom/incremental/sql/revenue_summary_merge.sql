SELECT payment_date::DATE AS payment_day, staff_id, count(*) AS payment_count, sum(amount)::DECIMAL(18,2) AS revenue,
       max(amount)::DECIMAL(18,2) AS largest_amount, count(DISTINCT year(last_update))::INT AS batch_count
FROM payments
GROUP BY ALL
