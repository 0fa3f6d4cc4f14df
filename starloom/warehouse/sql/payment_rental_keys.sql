-- uses: fact_payment
SELECT payment_id, rental_id, rental_key FROM payments JOIN fact_payment USING (payment_id)
