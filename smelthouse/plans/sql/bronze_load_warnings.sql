-- Exported lines with the wrong number of fields or with an unreadable field.
-- uses: export_fields
SELECT source_name, file_name, line_no, field_count::INTEGER AS field_count,
       expected_fields::INTEGER AS expected_fields,
       coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (sent IS NOT NULL AND loaded IS NULL), '')
           AS bad_columns,
       line_text
FROM export_fields
WHERE line_no IS NOT NULL
GROUP BY source_name, file_name, line_no, field_count, expected_fields, line_text
HAVING field_count <> expected_fields OR bad_columns <> ''
