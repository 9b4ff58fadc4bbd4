SELECT 'Patients' AS table_name, count(*) AS row_count FROM patients
UNION ALL SELECT 'Admissions', count(*) FROM admissions
UNION ALL SELECT 'Lab Results', count(*) FROM lab_results
UNION ALL SELECT 'Doctors', count(*) FROM doctors
UNION ALL SELECT 'Departments', count(*) FROM departments
