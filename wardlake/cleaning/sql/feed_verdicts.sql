-- The verdict of cleaning on every row of the three feeds.
-- uses: judged_patients, judged_admissions, judged_lab_results
SELECT feed, raw_id,
       CASE WHEN raw_id > first_raw_id THEN 'duplicate' WHEN reason IS NOT NULL THEN 'rejected' ELSE 'accepted' END
           AS verdict,
       if(raw_id > first_raw_id, NULL, reason) AS rejection_reason,
       nullif(first_raw_id, raw_id) AS kept_raw_id
FROM (
    SELECT 'patients' AS feed, raw_id, first_raw_id, reason FROM judged_patients
    UNION ALL SELECT 'admissions', raw_id, first_raw_id, reason FROM judged_admissions
    UNION ALL SELECT 'lab_results', raw_id, raw_id, reason FROM judged_lab_results
)
