-- Every registration, standardized, with the first row of the same person and its reason for rejection.
-- uses: white_space, standardize_dates
WITH stripped AS (
    SELECT r.* REPLACE (
        d.parsed_date AS date_of_birth,
        lower(trim(gender, (FROM white_space))) AS gender,
        trim(blood_type, (FROM white_space)) AS blood_type,
        trim(insurance_id, (FROM white_space)) AS insurance_id
    )
    FROM patients_raw r
    JOIN standardize_dates d ON d.raw_id = r.raw_id AND d.source_column = 'date_of_birth'
),
standardized AS (
    SELECT * EXCLUDE (load_timestamp) REPLACE (
        CASE WHEN gender IN ('m', 'male', 'man') THEN 'M'
             WHEN gender IN ('f', 'female', 'woman') THEN 'F'
             WHEN gender IN ('o', 'other', 'non-binary') THEN 'O' END AS gender,
        if(blood_type SIMILAR TO '(A|B|AB|O)[+-]', blood_type, NULL) AS blood_type,
        if(insurance_id IN ('', 'nan', 'None'), NULL, insurance_id) AS insurance_id
    )
    FROM stripped
)
SELECT *,
       min(raw_id) OVER (PARTITION BY first_name, last_name, date_of_birth) AS first_raw_id,
       CASE WHEN date_of_birth IS NULL THEN 'Missing or unparseable date_of_birth'
            WHEN gender IS NULL THEN 'Missing or unrecognized gender' END AS reason
FROM standardized
