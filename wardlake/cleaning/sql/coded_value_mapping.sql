-- uses: judged_patients, judged_admissions
WITH people AS (SELECT raw_id, r AS raw, j AS clean FROM patients_raw r JOIN judged_patients j USING (raw_id)),
stays AS (SELECT raw_id, r AS raw, j AS clean FROM admissions_raw r JOIN judged_admissions j USING (raw_id)),
mappings(feed, column_name, raw_value, clean_value, raw_id) AS (
    SELECT 'patients', 'gender', raw.gender, clean.gender, raw_id FROM people
    UNION ALL SELECT 'patients', 'blood_type', raw.blood_type, clean.blood_type, raw_id FROM people
    UNION ALL SELECT 'admissions', 'admission_type', raw.admission_type, clean.admission_type, raw_id FROM stays
    UNION ALL SELECT 'admissions', 'discharge_disposition', raw.discharge_disposition, clean.discharge_disposition,
                     raw_id FROM stays
    UNION ALL SELECT 'admissions', 'readmission_flag', raw.readmission_flag, clean.readmission_flag::VARCHAR,
                     raw_id FROM stays
    UNION ALL SELECT 'admissions', 'days_to_readmission', raw.days_to_readmission, clean.days_to_readmission::VARCHAR,
                     raw_id FROM stays
)
SELECT * EXCLUDE (raw_id), count(*) AS row_count, min(raw_id) AS first_raw_id FROM mappings GROUP BY ALL
