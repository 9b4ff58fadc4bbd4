-- uses: judged_patients
SELECT * EXCLUDE (first_raw_id, reason) FROM judged_patients WHERE raw_id = first_raw_id AND reason IS NULL
