-- uses: judged_admissions
SELECT * EXCLUDE (first_raw_id, bad_code, reason) FROM judged_admissions WHERE raw_id = first_raw_id AND reason IS NULL
