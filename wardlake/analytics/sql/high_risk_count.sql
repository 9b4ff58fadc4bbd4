-- uses: patient_risk_tiers_coalesced
SELECT count(*) AS high_risk_patients FROM patient_risk_tiers_coalesced WHERE risk_tier = 'High Risk'
