-- uses: care_ranking
SELECT * EXCLUDE (risk_position) FROM care_ranking
