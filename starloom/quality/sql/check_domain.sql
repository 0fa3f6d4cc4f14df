-- uses: checked_cells
SELECT table_name, column_name, optional_bound, count(*) FILTER (out_of_bounds) AS bad_rows,
       min(row_key) FILTER (out_of_bounds) AS first_row_key
FROM checked_cells
WHERE out_of_bounds IS NOT NULL
GROUP BY ALL
