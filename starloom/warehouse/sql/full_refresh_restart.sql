-- uses: table_names, checked_rows
SELECT phase, n.table_name, count(row_key) AS row_count, coalesce(sum(row_key), 0)::DECIMAL(38,0) AS key_sum
FROM (SELECT table_name, unnest(['before', 'stopped', 'resumed']) AS phase FROM table_names) n
LEFT JOIN checked_rows j
       ON j.table_name = n.table_name AND loaded AND (phase = 'resumed' OR coalesce(date_key, 0) <= 20251231)
GROUP BY ALL
