-- The totals of every patient id with a valid claim or procedure. Money is added exactly.
-- uses: valid_claims, valid_procedures
WITH billed AS (
    SELECT patient_id, count(*) AS claims, sum(claim_amount::DECIMAL(18, 8))::DOUBLE AS amount,
        min(claim_date) AS first_claim_date, max(claim_date) AS last_claim_date
    FROM valid_claims GROUP BY patient_id
), treated AS (
    SELECT patient_id, count(*) AS procedures, max(procedure_date) AS last_procedure_date,
        list_sort(list(DISTINCT procedure_code)) AS procedure_codes
    FROM valid_procedures GROUP BY patient_id
)
SELECT patient_id, coalesce(claims, 0) AS total_claims, coalesce(amount, 0) AS total_claim_amount,
    coalesce(procedures, 0) AS total_procedures,
    first_claim_date, last_claim_date, procedure_codes, last_procedure_date
FROM billed FULL JOIN treated USING (patient_id)
