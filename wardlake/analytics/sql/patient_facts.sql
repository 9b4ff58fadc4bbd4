-- Patients with their full name and their age on the reporting date.
SELECT patient_id, insurance_provider, concat(first_name, ' ', last_name) AS patient_name,
       2024 - year(date_of_birth) - if(month(date_of_birth) > 6, 1, 0) AS age
FROM patients
