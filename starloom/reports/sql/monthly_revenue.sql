-- uses: dim_date
SELECT year, month_number, month_name, count(*) AS payment_count, sum(amount)::DECIMAL(18,2) AS revenue
FROM payments
JOIN dim_date ON full_date = payment_date::DATE
GROUP BY ALL
