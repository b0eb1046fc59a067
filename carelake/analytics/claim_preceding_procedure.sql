-- uses: valid_claims, valid_procedures
WITH days AS (
    SELECT *, count(*) OVER day AS procedures FROM valid_procedures
    WHERE procedure_date IS NOT NULL
    WINDOW day AS (PARTITION BY patient_id, procedure_date)
    QUALIFY 1 = row_number() OVER (day ORDER BY procedure_id, procedure_code)
)
SELECT claim_id, c.patient_id, claim_amount, claim_date, procedure_date,
    (claim_date - procedure_date)::INTEGER AS days_after,
    coalesce(procedures, 0) AS procedures_that_day, procedure_id, procedure_code
FROM valid_claims c
ASOF LEFT JOIN days d ON c.patient_id = d.patient_id AND c.claim_date >= d.procedure_date
