-- The column names of the readable CSV files.
-- uses: white_space, csv_lines
SELECT file_id, [lower(trim(name, blanks)) FOR name IN fields] AS header
FROM (SELECT *, (FROM white_space) AS blanks FROM csv_lines WHERE line_number = 0)
WHERE list_contains(header, if(feed = 'patients', 'patient_id', 'admission_id'))
