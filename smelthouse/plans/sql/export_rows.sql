-- One row per data line of the export, with the list of its loaded values as text.
-- uses: export_fields
SELECT source_name, file_name, line_no, list(loaded ORDER BY place) AS field
FROM export_fields
WHERE line_no IS NOT NULL
GROUP BY ALL
