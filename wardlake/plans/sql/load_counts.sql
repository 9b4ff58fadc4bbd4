-- What a load does with the rows of each feed.
-- uses: cleaning_stats, load_lab_results
SELECT feed, rows_extracted, duplicates_removed AS rows_duplicate, rows_rejected, rows_accepted AS rows_transformed,
       count(*) FILTER (outcome IN ('invalid', 'orphan')) AS rows_quarantined,
       count(*) FILTER (outcome = 'exists') AS rows_skipped,
       count(*) FILTER (outcome = 'inserted') AS rows_loaded
FROM cleaning_stats
LEFT JOIN (
    SELECT 'patients' AS feed, outcome FROM load_patients
    UNION ALL SELECT 'admissions', outcome FROM load_admissions
    UNION ALL SELECT 'lab_results', outcome FROM load_lab_results
) USING (feed)
GROUP BY ALL
