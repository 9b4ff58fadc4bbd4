-- uses: white_space, judged_patients
WITH RECURSIVE people AS (
    SELECT raw_id, date_of_birth, nullif(insurance_id, 'N/A') AS policy,
           nullif(trim(patient_id, (FROM white_space)), '') AS source_id,
           nullif(lower(trim(first_name, (FROM white_space))), '') AS given,
           nullif(lower(trim(last_name, (FROM white_space))), '') AS family
    FROM judged_patients
),
links(here, there) AS (
    SELECT a.raw_id, b.raw_id FROM people a JOIN people b USING (source_id)
    UNION ALL SELECT a.raw_id, b.raw_id FROM people a JOIN people b USING (date_of_birth, given, family)
    UNION ALL SELECT a.raw_id, b.raw_id FROM people a JOIN people b USING (date_of_birth, policy)
),
reach(raw_id, reached) AS (
    SELECT raw_id, raw_id FROM people
    UNION SELECT raw_id, there FROM reach JOIN links ON here = reached
)
SELECT raw_id, cluster_id, count(*) OVER person AS cluster_size, count(DISTINCT source_id) OVER person AS source_ids
FROM people JOIN (SELECT raw_id, min(reached) AS cluster_id FROM reach GROUP BY ALL) USING (raw_id)
WINDOW person AS (PARTITION BY cluster_id)
