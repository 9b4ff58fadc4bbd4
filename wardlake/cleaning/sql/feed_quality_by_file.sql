-- uses: staged_patients as patients_raw, staged_admissions as admissions_raw, staged_lab_results as lab_results_raw
-- uses: judged_patients, judged_admissions, judged_lab_results
WITH records(file_id, reason, delivered) AS (
    SELECT r.file_id, reason, to_json(r) FROM patients_raw r JOIN judged_patients USING (raw_id)
    UNION ALL SELECT r.file_id, reason, to_json(r) FROM admissions_raw r JOIN judged_admissions USING (raw_id)
    UNION ALL SELECT r.file_id, reason, to_json(r) FROM lab_results_raw r JOIN judged_lab_results USING (raw_id)
),
totals AS (
    SELECT file_id, count(*) AS record_count, count(reason) AS rows_rejected, first(json_keys(delivered)) AS names,
           flatten(list([name FOR name IN json_keys(delivered) IF (delivered ->> name) IS NOT NULL])) AS filled
    FROM records
    GROUP BY file_id
)
SELECT file_id, feed, file_name, record_count, rows_rejected,
       round(10000 * rows_rejected / record_count) / 100 AS rejection_rate_pct,
       array_to_string([name FOR name IN names IF name <> 'load_timestamp' AND NOT list_contains(filled, name)], ', ')
           AS absent_columns
FROM totals JOIN feed_files USING (file_id)
