-- uses: checked_cells
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       count(value) FILTER (n > 1) AS repeated_values,
       coalesce(sum(n - 1) FILTER (value IS NOT NULL), 0)::BIGINT AS surplus_rows
FROM (SELECT table_name, column_name, value, count(*) AS n FROM checked_cells WHERE column_number <= 2 GROUP BY ALL)
GROUP BY ALL
