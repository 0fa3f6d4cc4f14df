SELECT customer_id, (DATE '2027-01-01' - max(rental_date)::DATE)::INT AS recency_days, count(*) AS rental_count,
       (SELECT coalesce(sum(amount), 0) FROM payments p
        WHERE p.customer_id = r.customer_id AND payment_date < '2027-01-01')::DECIMAL(18,2) AS spent
FROM rentals r
WHERE rental_date < '2027-01-01' AND customer_id IN (SELECT customer_id FROM customers)
GROUP BY customer_id
