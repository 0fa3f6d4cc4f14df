-- uses: fact_payment, checked_rows
SELECT * FROM fact_payment
WHERE payment_key IN (SELECT row_key FROM checked_rows WHERE table_name = 'fact_payment' AND loaded)
