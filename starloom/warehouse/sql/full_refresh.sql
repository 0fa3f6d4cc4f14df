-- uses: table_names, checked_rows, published_payments
SELECT table_name, count(row_key) AS built_rows, count(*) FILTER (NOT loaded) AS rejected_rows,
       count(*) FILTER (loaded) AS loaded_rows, coalesce(sum(row_key) FILTER (loaded), 0)::DECIMAL(38,0) AS key_sum,
       CASE WHEN table_name = 'fact_payment'
            THEN (SELECT coalesce(sum(amount), 0) FROM published_payments) END::DECIMAL(18,2) AS amount
FROM table_names
LEFT JOIN checked_rows USING (table_name)
GROUP BY table_name
