-- uses: patient_risk_tiers_coalesced
SELECT risk_tier, count(*) AS patient_count, round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS share_pct,
       round(100 * sum(total_admissions) / count(*)) / 100 AS mean_admissions,
       round(100 * sum(total_readmissions) / count(*)) / 100 AS mean_readmissions,
       round(sum(round(100 * risk_score)) / count(*)) / 100 AS mean_risk_score
FROM patient_risk_tiers_coalesced
GROUP BY 1
