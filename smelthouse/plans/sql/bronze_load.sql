-- Rows, nulls and distinct values of every column that the export loads into.
-- uses: export_fields
SELECT source_name AS table_name, column_name, count(line_no) AS row_count,
       count(line_no) - count(loaded) AS null_count, count(DISTINCT loaded) AS distinct_count
FROM export_fields
GROUP BY ALL
