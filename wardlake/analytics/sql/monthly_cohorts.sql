-- uses: stay_facts
SELECT cohort_month, count(DISTINCT patient_id) AS cohort_size, sum(flagged)::BIGINT AS total_readmissions,
       round(10 * sum(days) / count(days)) / 10 AS avg_los,
       round(10000 * total_readmissions / cohort_size) / 100 AS readmission_rate_pct
FROM (SELECT *, min(admission_month) OVER (PARTITION BY patient_id) AS cohort_month FROM stay_facts)
GROUP BY 1
