SELECT customer_id, count(*) FILTER (rental_date < '2026-07-01') AS recent_rentals,
       (max(rental_date) < '2026-07-01')::INT AS churned
FROM rentals
WHERE rental_date >= '2025-07-01' AND rental_date < '2027-01-01'
GROUP BY ALL
HAVING recent_rentals > 0
