-- uses: procedure_analytics
WITH years AS (
    SELECT procedure_year, count(*) AS rows_after, count(DISTINCT patient_id) AS unique_patients,
        avg(avg_patient_claim) AS mean_patient_claim
    FROM procedure_analytics GROUP BY procedure_year
), first_load AS (
    SELECT year(procedure_date) AS early_year, count(*) AS early_rows
    FROM valid_procedures r JOIN admitted_patients USING (patient_id)
    WHERE r.delivery_date <= DATE '2024-06-30' GROUP BY early_year
)
SELECT procedure_year, coalesce(early_rows, 0) AS rows_before, rows_after,
    rows_before <> rows_after AS changed, unique_patients, mean_patient_claim
FROM years LEFT JOIN first_load ON procedure_year IS NOT DISTINCT FROM early_year
