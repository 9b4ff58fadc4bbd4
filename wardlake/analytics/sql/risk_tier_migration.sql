-- uses: care_ranking, refresh_readmission_flags
WITH gains AS (
    SELECT patient_id, count(*) FILTER (readmission_flag <> previous_flag) AS gained
    FROM refresh_readmission_flags
    GROUP BY ALL
),
moved AS (
    SELECT risk_tier AS tier_before, gained,
           ntile(4) OVER (ORDER BY round(100 * risk_score) + 300 * gained DESC NULLS FIRST, patient_id) AS quartile
    FROM care_ranking JOIN gains USING (patient_id)
)
SELECT tier_before, ['High Risk', 'Medium-High Risk', 'Medium-Low Risk', 'Low Risk'][quartile] AS tier_after,
       count(*) AS patient_count, sum(gained)::BIGINT AS newly_flagged_stays
FROM moved
GROUP BY 1, 2
