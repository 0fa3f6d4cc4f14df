WITH months AS (
    SELECT customer_id, date_trunc('month', payment_date)::DATE AS month_start,
           coalesce(first_name || ' ' || last_name, 'Unknown') AS customer_name, count(*) AS payment_count,
           sum(greatest(amount, 0))::DECIMAL(18,2) AS charges, sum(least(amount, 0))::DECIMAL(18,2) AS refunds,
           sum(amount)::DECIMAL(18,2) AS total
    FROM payments LEFT JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY month_start, customer_id) AS invoice_number, *,
       (sum(total) OVER (PARTITION BY customer_id ORDER BY month_start))::DECIMAL(18,2) AS total_to_date
FROM months
