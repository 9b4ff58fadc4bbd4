-- Whether each delivered file is readable, and its number of records.
-- uses: csv_records, json_arrays
SELECT file_id, feed, file_name,
       if(records IS NULL, 'unreadable', 'staged') AS status,
       coalesce(records, 0) AS record_count
FROM feed_files
LEFT JOIN (
    SELECT file_id, count(record_number) AS records FROM csv_headers LEFT JOIN csv_records USING (file_id) GROUP BY ALL
    UNION ALL SELECT file_id, len(objects) FROM json_arrays
) USING (file_id)
