-- uses: stay_facts
SELECT insurance_provider, count(DISTINCT patient_id) AS total_patients, count(*) AS total_admissions,
       sum(flagged)::BIGINT AS readmissions,
       round(10000 * readmissions / total_admissions) / 100 AS readmission_rate_pct,
       round(10 * sum(days) / count(days)) / 10 AS avg_length_of_stay
FROM stay_facts JOIN patients USING (patient_id)
GROUP BY 1
HAVING insurance_provider IS NOT NULL
