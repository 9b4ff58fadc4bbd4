WITH followed AS (
    SELECT department_id, DATE '2024-06-30' - discharge_date AS follow_up,
           (SELECT min(back.admission_date - stay.discharge_date) FROM admissions back
            WHERE back.patient_id = stay.patient_id AND back.admission_date > stay.admission_date
              AND back.admission_date >= stay.discharge_date) AS wait
    FROM admissions stay
    WHERE discharge_date <= DATE '2024-06-30'
),
life_table AS (
    SELECT department_id, day_number,
           count(*) FILTER (least(wait, follow_up) >= day_number) AS at_risk,
           count(*) FILTER (wait = day_number AND wait <= follow_up) AS returned
    FROM (SELECT *, unnest(range(31)) AS day_number FROM followed)
    GROUP BY ALL
)
SELECT *,
       1 - product(1 - returned / greatest(at_risk, 1)) OVER (PARTITION BY department_id ORDER BY day_number)
           AS cumulative_rate
FROM life_table
