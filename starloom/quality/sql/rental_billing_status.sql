-- uses: rentals_with_copy
SELECT r.rental_id, rental_rate, count(payment_id) AS payment_count, coalesce(sum(amount), 0)::DECIMAL(18,2) AS paid,
       count(*) FILTER (p.customer_id <> r.customer_id) AS other_payer_count,
       count(*) FILTER (payment_date < rental_date) AS early_count,
       CASE WHEN payment_count = 0 THEN 'unpaid' WHEN rental_rate IS NULL THEN 'unpriced'
            WHEN paid < rental_rate THEN 'short' WHEN paid = rental_rate THEN 'exact' ELSE 'above' END AS status
FROM rentals_with_copy r
LEFT JOIN films USING (film_id)
LEFT JOIN payments p ON p.rental_id = r.rental_id
GROUP BY r.rental_id, rental_rate
