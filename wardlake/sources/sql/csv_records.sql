-- The records of the readable CSV files as maps from column name to text.
-- uses: csv_headers
SELECT file_id, feed, line_number AS record_number, map(header, list_resize(fields, len(header), '')) AS record
FROM csv_lines JOIN csv_headers USING (file_id)
WHERE line_number > 0
