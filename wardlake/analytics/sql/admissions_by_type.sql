SELECT admission_type, count(*) AS total_admissions, round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS share_pct
FROM admissions
GROUP BY 1
