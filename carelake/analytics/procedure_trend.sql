-- uses: admitted_patients, valid_procedures
WITH months AS (
    SELECT procedure_code, date_trunc('month', procedure_date) AS start, count(*) AS performed,
        count(DISTINCT patient_id) AS unique_patients
    FROM valid_procedures JOIN admitted_patients USING (patient_id) GROUP BY ALL
)
SELECT m.procedure_code, strftime(m.start, '%Y-%m') AS procedure_month,
    m.performed AS total_procedures, m.unique_patients,
    m.performed / sum(m.performed) OVER (PARTITION BY m.start) AS month_share,
    CASE WHEN m.start IS NOT NULL THEN m.performed - coalesce(e.performed, 0) END
        AS change_from_previous
FROM months m LEFT JOIN months e
    ON e.procedure_code = m.procedure_code AND e.start = m.start - INTERVAL 1 MONTH
