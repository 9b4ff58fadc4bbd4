-- uses: white_space
WITH stripped AS (
    SELECT raw_id, load_timestamp, nullif(trim(COLUMNS(* EXCLUDE (raw_id, load_timestamp)), (FROM white_space)), '')
    FROM patients_raw
    WHERE load_timestamp IS NOT NULL
),
latest AS (
    SELECT * FROM stripped
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY load_timestamp DESC, raw_id DESC) = 1
),
merged AS (
    SELECT p.patient_id, p.updated_at, f.load_timestamp,
           [p.phone, p.email, p.address, p.city, p.state, p.zip_code, p.insurance_provider] AS was,
           [coalesce(f.phone, p.phone), coalesce(f.email, p.email), coalesce(f.address, p.address),
            coalesce(f.city, p.city), coalesce(f.state, p.state), coalesce(f.zip_code, p.zip_code),
            coalesce(f.insurance_provider, p.insurance_provider)] AS details
    FROM patients p
    LEFT JOIN latest f ON f.patient_id = p.source_patient_id AND f.load_timestamp > p.updated_at
)
SELECT patient_id, details[1] AS phone, details[2] AS email, details[3] AS address, details[4] AS city,
       details[5] AS state, details[6] AS zip_code, details[7] AS insurance_provider,
       if(details IS DISTINCT FROM was, load_timestamp, updated_at) AS updated_at,
       details IS DISTINCT FROM was AS changed
FROM merged
