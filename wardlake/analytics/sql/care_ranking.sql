-- Known patients in the order of their care scores.
-- uses: patient_histories, patient_facts
SELECT patient_id, patient_name, age, total_admissions, total_readmissions, mean_tenths / 10 AS avg_los,
       (100 * total_admissions + 300 * total_readmissions + 5 * mean_tenths) / 100 AS risk_score,
       ['High Risk', 'Medium-High Risk', 'Medium-Low Risk', 'Low Risk'][ntile(4) OVER ranking] AS risk_tier,
       last_admission, row_number() OVER ranking AS risk_position
FROM patient_histories JOIN patient_facts USING (patient_id)
WINDOW ranking AS (ORDER BY risk_score DESC NULLS FIRST, patient_id)
