WITH calendar AS (
    SELECT department_id, department_name,
           unnest(generate_series(DATE '2021-01-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS census_date
    FROM departments
)
SELECT calendar.department_id, census_date, department_name,
       count(*) FILTER (admission_date = census_date) AS admitted,
       count(*) FILTER (discharge_date = census_date) AS discharged,
       count(admission_id) FILTER (discharge_date IS DISTINCT FROM census_date) AS in_house,
       count(*) FILTER (readmission_flag AND discharge_date IS DISTINCT FROM census_date) AS flagged_in_house
FROM calendar
LEFT JOIN admissions stay
    ON stay.department_id = calendar.department_id
   AND census_date BETWEEN admission_date AND coalesce(discharge_date, DATE '9999-12-31')
GROUP BY ALL
