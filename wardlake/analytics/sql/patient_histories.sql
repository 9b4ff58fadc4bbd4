-- The totals of every patient id that has stays.
-- uses: stay_facts
SELECT patient_id, count(*) AS total_admissions, sum(flagged)::BIGINT AS total_readmissions,
       coalesce(sum(days), 0) AS total_days, round(10 * sum(days) / count(days)) AS mean_tenths,
       min(admission_date) AS first_admission, max(admission_date) AS last_admission
FROM stay_facts
GROUP BY ALL
