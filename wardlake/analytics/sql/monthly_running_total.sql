-- uses: stay_facts
SELECT admission_month, count(*) AS monthly_count, sum(flagged)::BIGINT AS monthly_readmissions,
       round(10000 * monthly_readmissions / monthly_count) / 100 AS monthly_readmission_rate,
       (sum(count(*)) OVER (ORDER BY admission_month))::BIGINT AS running_total_admissions
FROM stay_facts
GROUP BY 1
