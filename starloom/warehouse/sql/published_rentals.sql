-- uses: fact_rental, checked_rows
SELECT * FROM fact_rental
WHERE rental_key IN (SELECT row_key FROM checked_rows WHERE table_name = 'fact_rental' AND loaded)
