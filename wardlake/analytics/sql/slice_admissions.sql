SELECT admissions.*
FROM admissions JOIN departments USING (department_id)
WHERE year(admission_date) = 2023 AND department_name IN ('Emergency North', 'Intensive Care', 'Heart Centre')
