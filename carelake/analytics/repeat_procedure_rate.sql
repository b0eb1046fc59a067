-- uses: valid_procedures
WITH services AS (
    SELECT *, lead(procedure_date) OVER (
        PARTITION BY patient_id, procedure_code ORDER BY procedure_date) - procedure_date AS gap
    FROM (SELECT DISTINCT patient_id, procedure_code, procedure_date FROM valid_procedures)
    WHERE procedure_date IS NOT NULL
)
SELECT procedure_code, count(*) AS services, count(*) FILTER (gap <= 30) AS repeated_services,
    100 * repeated_services / count(*) AS repeat_rate,
    count(DISTINCT patient_id) FILTER (gap <= 30) AS repeat_patients,
    avg(gap) FILTER (gap <= 30) AS avg_gap_days
FROM services GROUP BY procedure_code
