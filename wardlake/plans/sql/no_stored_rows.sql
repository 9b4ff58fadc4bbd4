-- Stands for the key columns of a warehouse table that is still empty.
SELECT 0::BIGINT AS patient_id, 0::BIGINT AS admission_id, 0::BIGINT AS lab_result_id,
       '' AS source_patient_id, '' AS source_admission_id
WHERE false
