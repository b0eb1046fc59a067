-- uses: admitted_patients, valid_procedures
SELECT CASE WHEN age >= 65 THEN 'SENIOR' WHEN age >= 18 THEN 'ADULT' ELSE 'PEDIATRIC' END
        AS age_group,
    gender, row_number() OVER (people ORDER BY count(*) DESC, procedure_code)::INTEGER AS code_rank,
    procedure_code, count(*) AS total_procedures, count(DISTINCT patient_id) AS unique_patients,
    count(*) / sum(count(*)) OVER people AS group_share
FROM valid_procedures JOIN admitted_patients USING (patient_id)
GROUP BY age_group, gender, procedure_code
WINDOW people AS (PARTITION BY age_group, gender)
QUALIFY code_rank <= 10
