-- uses: care_ranking
SELECT * FROM care_ranking WHERE risk_tier = 'High Risk'
