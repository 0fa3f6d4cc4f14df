-- uses: table_names, checked_rows
WITH counted AS (
    SELECT table_name, count(row_key) AS all_rows, count(*) FILTER (loaded) AS clean_rows,
           count(*) FILTER (has_null) AS null_rows, count(*) FILTER (out_of_bounds) AS domain_rows,
           count(*) FILTER (parent_missing) AS orphan_rows,
           (SELECT bool_and(loaded) FROM checked_rows) AS published
    FROM table_names
    LEFT JOIN checked_rows USING (table_name)
    GROUP BY table_name
)
SELECT 2 AS attempt, table_name, all_rows AS offered_rows, null_rows, domain_rows, orphan_rows, published,
       CASE WHEN published THEN all_rows ELSE clean_rows END AS visible_rows
FROM counted
UNION ALL
SELECT 1, table_name, clean_rows, 0, 0, 0, true, clean_rows FROM counted
