-- uses: checked_cells, checked_rows, foreign_key_values, fact_payment
WITH faults AS (
    SELECT *, prefix(table_name, 'dim_')
              AND column_name NOT IN ('rental_duration', 'rental_rate', 'replacement_cost', 'store_id') AS mendable
    FROM checked_cells
    WHERE (required AND value IS NULL) OR (out_of_bounds AND NOT optional_bound)
), own AS (
    SELECT table_name, row_key, loaded, count(*) FILTER (NOT mendable) = 0 AS sound,
           string_agg(column_name, ',' ORDER BY column_number) FILTER (mendable) AS mended_columns
    FROM checked_rows LEFT JOIN faults USING (table_name, row_key)
    GROUP BY ALL
), held_back AS (
    SELECT DISTINCT f.table_name, f.row_key, true AS is_orphan
    FROM foreign_key_values f
    ANTI JOIN own p ON p.table_name = parent_table AND p.row_key = parent_key AND p.sound
)
SELECT table_name, row_key, mended_columns, sound AND is_orphan IS NULL AS published, amount
FROM own
LEFT JOIN held_back USING (table_name, row_key)
LEFT JOIN fact_payment ON payment_key = CASE WHEN table_name = 'fact_payment' THEN row_key END
WHERE NOT loaded
