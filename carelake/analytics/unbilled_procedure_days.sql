-- uses: admitted_patients, valid_claims, valid_procedures
SELECT patient_id, procedure_date, count(*) AS total_procedures,
    list_sort(list(DISTINCT procedure_code)) AS procedure_codes,
    500::DOUBLE * count(*) AS estimated_value
FROM valid_procedures r SEMI JOIN admitted_patients USING (patient_id)
WHERE procedure_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM (SELECT DISTINCT patient_id, claim_date FROM valid_claims) c
    WHERE c.patient_id = r.patient_id
      AND c.claim_date BETWEEN r.procedure_date AND r.procedure_date + 30)
GROUP BY patient_id, procedure_date
