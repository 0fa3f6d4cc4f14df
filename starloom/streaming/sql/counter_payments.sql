SELECT r.rental_id, count(payment_id) AS payment_count, coalesce(sum(amount), 0)::DECIMAL(18,2) AS paid,
       min(payment_date) AS first_payment_date
FROM rentals r
LEFT JOIN payments p ON p.rental_id = r.rental_id AND payment_date BETWEEN rental_date AND rental_date + INTERVAL 1 HOUR
GROUP BY ALL
