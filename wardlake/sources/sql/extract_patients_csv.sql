-- uses: csv_records
SELECT file_id, record_number,
       record['patient_id'] AS patient_id, record['first_name'] AS first_name, record['last_name'] AS last_name,
       record['date_of_birth'] AS date_of_birth, record['gender'] AS gender, record['blood_type'] AS blood_type,
       record['phone'] AS phone, record['email'] AS email, record['address'] AS address, record['city'] AS city,
       record['state'] AS state, record['zip_code'] AS zip_code,
       record['insurance_provider'] AS insurance_provider, record['insurance_id'] AS insurance_id
FROM csv_records
WHERE feed = 'patients'
