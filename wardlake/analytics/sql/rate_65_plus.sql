-- uses: stay_facts
SELECT if(date_of_birth <= DATE '1959-06-30', '65+', 'Under 65') AS age_group,
       round(10000 * sum(flagged) / count(*)) / 100 AS readmission_rate_pct
FROM stay_facts JOIN patients USING (patient_id)
GROUP BY ALL
