-- uses: source_ids
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(id) AS null_count,
       min(id) AS min_value, max(id) AS max_value, count(DISTINCT id) AS distinct_count
FROM source_ids
GROUP BY ALL
