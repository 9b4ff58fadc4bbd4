-- uses: stay_pairs
WITH RECURSIVE links(here, there) AS (
    SELECT first_admission_id, readmission_id FROM stay_pairs
    UNION ALL SELECT readmission_id, first_admission_id FROM stay_pairs
),
reach(admission_id, reached) AS (
    SELECT admission_id, admission_id FROM admissions
    UNION SELECT admission_id, there FROM reach JOIN links ON here = reached
)
SELECT admission_id, patient_id, episode_id, count(*) OVER episode AS episode_stays,
       min(admission_date) OVER episode AS episode_start, max(admission_date) OVER episode AS episode_last_admission
FROM admissions JOIN (SELECT admission_id, min(reached) AS episode_id FROM reach GROUP BY ALL) USING (admission_id)
WINDOW episode AS (PARTITION BY episode_id)
