-- uses: stay_facts
SELECT count(*) AS total_admissions, sum(flagged)::BIGINT AS total_readmissions,
       round(10000 * total_readmissions / total_admissions) / 100 AS readmission_rate_pct,
       round(10 * sum(days) / count(days)) / 10 AS avg_length_of_stay
FROM stay_facts
