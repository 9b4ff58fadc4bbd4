-- uses: file_ledger
SELECT file_id, feed, file_name,
       CASE WHEN feed NOT IN ('patients', 'admissions', 'lab_results') THEN 'Unknown feed'
            WHEN coalesce(content, '') = '' THEN 'No content'
            WHEN feed = 'patients' THEN 'No patient_id header'
            WHEN feed = 'admissions' THEN 'No admission_id header'
            ELSE 'Not one complete JSON array of objects' END AS problem
FROM feed_files
WHERE file_id IN (SELECT file_id FROM file_ledger WHERE status = 'unreadable')
