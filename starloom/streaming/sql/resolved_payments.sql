-- uses: fact_payment_incremental
SELECT * EXCLUDE (payment_key, load_run) FROM fact_payment_incremental
