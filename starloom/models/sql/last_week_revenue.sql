-- uses: payments_with_copy
SELECT store_id, isodow(payment_date) AS weekday, sum(amount)::DOUBLE AS revenue
FROM payments_with_copy
WHERE payment_date::DATE BETWEEN '2026-11-24' AND '2026-11-30'
GROUP BY ALL
