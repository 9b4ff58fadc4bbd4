WITH totals AS (
    SELECT department_name, count(*) AS total_admissions, count(*) FILTER (readmission_flag) AS total_readmissions,
           round(10000 * total_readmissions / total_admissions) AS points
    FROM admissions JOIN departments USING (department_id)
    GROUP BY department_name
)
SELECT * EXCLUDE (points), points / 100 AS readmission_rate_pct, avg(points) OVER () / 100 AS mean_rate_pct,
       points > avg(points) OVER () AS above_mean
FROM totals
