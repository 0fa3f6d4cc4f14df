-- uses: checked_cells
SELECT table_name, column_name, count(*) FILTER (value IS NULL) AS null_rows,
       min(row_key) FILTER (value IS NULL) AS first_row_key
FROM checked_cells
WHERE required
GROUP BY ALL
