-- uses: stay_pairs
SELECT * EXCLUDE (first_admission_date) FROM stay_pairs
