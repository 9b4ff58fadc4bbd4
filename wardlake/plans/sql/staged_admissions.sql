-- uses: extract_admissions_csv
SELECT row_number() OVER (ORDER BY file_id, record_number) AS raw_id, *, NULL AS load_timestamp
FROM extract_admissions_csv
