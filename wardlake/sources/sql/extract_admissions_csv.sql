-- uses: csv_records
SELECT file_id, record_number,
       record['admission_id'] AS admission_id, record['patient_id'] AS patient_id, record['doctor_id'] AS doctor_id,
       record['department'] AS department,
       record['admission_date'] AS admission_date, record['discharge_date'] AS discharge_date,
       record['admission_type'] AS admission_type, record['discharge_disposition'] AS discharge_disposition,
       record['primary_diagnosis_code'] AS primary_diagnosis_code,
       record['readmission_flag'] AS readmission_flag, record['days_to_readmission'] AS days_to_readmission
FROM csv_records
WHERE feed = 'admissions'
