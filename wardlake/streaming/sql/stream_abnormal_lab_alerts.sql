SELECT lab_result_id, admission_id, patient_id, doctor_id, department_id, test_name, test_date, result_value
FROM lab_results JOIN admissions USING (admission_id)
WHERE is_abnormal
