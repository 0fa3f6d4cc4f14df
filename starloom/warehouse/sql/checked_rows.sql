-- Every row of the seven tables with the kinds of rule that it breaks.
-- uses: checked_cells, foreign_key_values
WITH own AS (
    SELECT table_name, row_key, bool_or(required AND value IS NULL) AS has_null,
           count(*) FILTER (out_of_bounds AND NOT optional_bound) > 0 AS out_of_bounds
    FROM checked_cells
    GROUP BY ALL
), linked AS (
    SELECT f.table_name, f.row_key, bool_or(p.row_key IS NULL) AS parent_missing,
           bool_or(p.has_null OR p.out_of_bounds) AS parent_rejected,
           max(parent_key) FILTER (parent_table = 'dim_date') AS date_key
    FROM foreign_key_values f
    LEFT JOIN own p ON p.table_name = f.parent_table AND p.row_key = f.parent_key
    GROUP BY ALL
)
SELECT table_name, row_key, has_null, out_of_bounds, parent_missing IS TRUE AS parent_missing,
       CASE WHEN table_name = 'dim_date' THEN row_key ELSE date_key END AS date_key,
       (has_null OR out_of_bounds OR parent_missing OR parent_rejected) IS NOT TRUE AS loaded
FROM own
LEFT JOIN linked USING (table_name, row_key)
