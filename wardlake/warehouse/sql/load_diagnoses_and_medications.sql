-- uses: check_required_and_widths, check_value_rules
WITH versions AS (
    SELECT 'diagnoses' AS table_name, diagnosis_id AS row_id, copies, admission_id, NULL AS doctor_id, icd10_code
    FROM (SELECT *, count(*) AS copies FROM diagnoses GROUP BY ALL)
    UNION ALL
    SELECT 'medications', medication_id, copies, admission_id, prescribed_by, NULL
    FROM (SELECT *, count(*) AS copies FROM medications GROUP BY ALL)
),
faulty AS (
    SELECT table_name, row_id, true AS invalid FROM check_required_and_widths
    UNION SELECT table_name, row_id, true FROM check_value_rules
),
refusals AS (
    SELECT *,
           CASE WHEN count(*) OVER (PARTITION BY table_name, row_id) > 1 THEN 'conflict'
                WHEN invalid THEN 'invalid'
                WHEN admission_id NOT IN (SELECT a.admission_id FROM admissions a) THEN 'orphan'
                WHEN doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT d.doctor_id FROM doctors d) THEN 'orphan'
           END AS refusal
    FROM versions LEFT JOIN faulty USING (table_name, row_id)
),
held AS (
    SELECT *,
           CASE WHEN refusal IS NOT NULL THEN NULL
                WHEN table_name = 'medications' THEN row_id
                ELSE min(row_id) OVER (PARTITION BY table_name, refusal, admission_id, icd10_code) END AS kept_row_id
    FROM refusals
)
SELECT table_name, row_id, sum(copies)::BIGINT AS row_count,
       coalesce(refusal, if(kept_row_id = row_id, 'inserted', 'exists')) AS outcome, kept_row_id
FROM held
GROUP BY ALL
