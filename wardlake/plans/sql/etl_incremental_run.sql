-- uses: load_counts
SELECT feed AS table_name, stored AS rows_before, rows_extracted, rows_rejected, rows_transformed, rows_quarantined,
       rows_skipped, rows_loaded, stored + rows_loaded AS rows_after,
       if(rows_after > 0, coalesce(top_key, 0) + rows_loaded, NULL) AS largest_key
FROM load_counts
JOIN (
    SELECT 'patients' AS feed, count(*) AS stored, max(patient_id) AS top_key FROM patients
    UNION ALL SELECT 'admissions', count(*), max(admission_id) FROM admissions
    UNION ALL SELECT 'lab_results', count(*), max(lab_result_id) FROM lab_results
) USING (feed)
