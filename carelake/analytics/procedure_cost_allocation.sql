-- uses: valid_claims, valid_procedures
WITH bills AS (
    SELECT patient_id, claim_date AS procedure_date, sum(claim_amount) AS bill
    FROM valid_claims GROUP BY ALL
), shares AS (
    SELECT procedure_code, bill / count(*) OVER (PARTITION BY patient_id, procedure_date) AS amount
    FROM valid_procedures LEFT JOIN bills USING (patient_id, procedure_date)
)
SELECT procedure_code, count(*) AS total_procedures, count(amount) AS billed_procedures,
    coalesce(sum(amount), 0) AS allocated_amount, avg(amount) AS avg_allocated_amount
FROM shares GROUP BY procedure_code
