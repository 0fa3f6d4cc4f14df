SELECT payment_id, rental_id, coalesce(rental_id, -1) AS lookup_id FROM payments
