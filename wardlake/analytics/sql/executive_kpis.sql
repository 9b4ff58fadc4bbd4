-- uses: stay_facts, high_risk_count
SELECT count(*) AS total_admissions,
       round(10000 * sum(flagged) / count(*)) / 100 AS readmission_rate_pct,
       (FROM high_risk_count) AS high_risk_patients,
       round(100 * sum(days) / count(days)) / 100 AS avg_length_of_stay,
       (SELECT max(run_timestamp) FROM etl_run_log) AS last_run_timestamp
FROM stay_facts
