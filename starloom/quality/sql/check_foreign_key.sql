-- uses: foreign_key_values, checked_rows
SELECT table_name, column_name, row_key, parent_table, parent_key AS missing_value
FROM foreign_key_values f
ANTI JOIN checked_rows p ON p.table_name = f.parent_table AND p.row_key = f.parent_key
