-- Every staged stay, standardized, with the first row of the same id and its reason for rejection.
-- uses: white_space, standardize_dates, validate_icd10
WITH stripped AS (
    SELECT r.* REPLACE (
        came.parsed_date AS admission_date,
        if(went.parsed_date < came.parsed_date, NULL, went.parsed_date) AS discharge_date,
        trim(admission_type, (FROM white_space)) AS admission_type,
        trim(discharge_disposition, (FROM white_space)) AS discharge_disposition,
        lower(trim(readmission_flag, (FROM white_space))) AS readmission_flag,
        trunc(try_cast(regexp_extract(
            trim(days_to_readmission, (FROM white_space)), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
        ) AS DOUBLE)) AS days_to_readmission
    )
    FROM admissions_raw r
    JOIN standardize_dates came ON came.raw_id = r.raw_id AND came.source_column = 'admission_date'
    JOIN standardize_dates went ON went.raw_id = r.raw_id AND went.source_column = 'discharge_date'
),
counted AS (
    SELECT * REPLACE (
               if(days_to_readmission >= 0, try_cast(days_to_readmission AS BIGINT), NULL) AS days_to_readmission
           ),
           coalesce(upper(trim(primary_diagnosis_code, (FROM white_space))), '')
               IN (SELECT code FROM validate_icd10 WHERE NOT is_valid) AS bad_code
    FROM stripped
)
SELECT * EXCLUDE (load_timestamp) REPLACE (
           if(admission_type IN ('Emergency', 'Urgent', 'Newborn'), admission_type, 'Elective') AS admission_type,
           if(discharge_disposition IN ('Home', 'Transfer', 'AMA', 'Expired', 'Rehab', 'SNF'),
              discharge_disposition, NULL) AS discharge_disposition,
           (readmission_flag IN ('true', '1', 'yes', 'y', 't') AND days_to_readmission >= 0) IS TRUE AS readmission_flag
       ),
       min(raw_id) OVER (PARTITION BY admission_id) AS first_raw_id,
       CASE WHEN admission_date IS NULL THEN 'Missing or unparseable admission_date'
            WHEN bad_code THEN 'Invalid ICD-10 code' END AS reason
FROM counted
