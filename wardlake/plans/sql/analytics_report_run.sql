-- uses: rate_by_department, rate_by_age_group, top_diagnoses, readmission_pairs_30d, los_by_department_type
-- uses: frequent_patients, doctor_performance, doctor_rank_in_department, monthly_running_total
-- uses: days_since_last_discharge, patient_risk_tiers, monthly_cohorts, rate_by_insurer, rate_by_abnormal_lab_tier
-- uses: abnormal_rate_by_test, run_history, data_quality_trend, refresh_readmission_flags
WITH steps(step_number, step_name, row_count) AS (
    SELECT 1::BIGINT, 'overall_readmission_rate', 1
    UNION ALL SELECT 2, 'rate_by_department', count(*) FROM rate_by_department
    UNION ALL SELECT 3, 'rate_by_age_group', count(*) FROM rate_by_age_group
    UNION ALL SELECT 4, 'top_diagnoses', count(*) FROM top_diagnoses
    UNION ALL SELECT 5, 'readmission_pairs_30d', count(*) FROM readmission_pairs_30d
    UNION ALL SELECT 6, 'los_by_department_type', count(*) FROM los_by_department_type
    UNION ALL SELECT 7, 'frequent_patients', count(*) FROM frequent_patients
    UNION ALL SELECT 8, 'doctor_performance', count(*) FROM doctor_performance
    UNION ALL SELECT 9, 'doctor_rank_in_department', count(*) FROM doctor_rank_in_department
    UNION ALL SELECT 10, 'monthly_running_total', count(*) FROM monthly_running_total
    UNION ALL SELECT 11, 'days_since_last_discharge', count(*) FROM days_since_last_discharge
    UNION ALL SELECT 12, 'patient_risk_tiers', count(*) FROM patient_risk_tiers
    UNION ALL SELECT 13, 'monthly_cohorts', count(*) FROM monthly_cohorts
    UNION ALL SELECT 14, 'rate_by_insurer', count(*) FROM rate_by_insurer
    UNION ALL SELECT 15, 'rate_by_abnormal_lab_tier', count(*) FROM rate_by_abnormal_lab_tier
    UNION ALL SELECT 16, 'abnormal_rate_by_test', count(*) FROM abnormal_rate_by_test
    UNION ALL SELECT 17, 'run_history', count(*) FROM run_history
    UNION ALL SELECT 18, 'data_quality_trend', count(*) FROM data_quality_trend
    UNION ALL SELECT 19, 'refresh_readmission_flags', count(*) FROM refresh_readmission_flags
              WHERE readmission_flag <> previous_flag
    UNION ALL SELECT 20, 'executive_summary', least(count(*), 1) FROM refresh_readmission_flags WHERE readmission_flag
)
SELECT *,
       if(step_number < 19,
          (SELECT count(*) FROM refresh_readmission_flags WHERE previous_flag),
          (SELECT count(*) FROM refresh_readmission_flags WHERE readmission_flag)) AS flagged_admissions
FROM steps
