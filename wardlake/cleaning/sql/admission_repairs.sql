-- uses: judged_admissions
WITH stays AS (
    SELECT j.*, parsed_date AS stated_discharge, lower(trim(r.readmission_flag, (FROM white_space))) AS stated_flag,
           CASE WHEN raw_id > first_raw_id THEN 'duplicate' WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END
               AS verdict
    FROM judged_admissions j JOIN admissions_raw r USING (raw_id) JOIN standardize_dates USING (raw_id)
    WHERE source_column = 'discharge_date'
)
SELECT raw_id, admission_id, admission_date, stated_discharge, 'Discharge before admission dropped' AS repair, verdict
FROM stays
WHERE stated_discharge < admission_date
UNION ALL
SELECT raw_id, admission_id, admission_date, stated_discharge, 'Readmission flag without days cleared', verdict
FROM stays
WHERE stated_flag IN ('true', '1', 'yes', 'y', 't') AND days_to_readmission IS NULL
