-- uses: patient_histories
SELECT patient_id, total_admissions, total_readmissions, mean_tenths / 10 AS avg_los,
       (100 * total_admissions + 300 * total_readmissions + 5 * mean_tenths) / 100 AS risk_score, last_admission
FROM patient_histories
