-- uses: staged_patients as patients_raw, staged_admissions as admissions_raw, staged_lab_results as lab_results_raw
-- uses: no_stored_rows as patients, no_stored_rows as admissions, no_stored_rows as lab_results
-- uses: load_counts
SELECT * FROM load_counts
