-- uses: valid_claims, valid_procedures
WITH days AS (
    SELECT patient_id, procedure_date AS claim_date, count(*) AS related_procedures
    FROM valid_procedures GROUP BY ALL
)
SELECT claim_id, patient_id, claim_date, max(claim_amount) AS claim_amount, related_procedures
FROM valid_claims JOIN days USING (patient_id, claim_date)
GROUP BY ALL
