-- uses: enriched_pairs, valid_procedures
WITH counted AS (
    SELECT *, (
        SELECT count(*) FROM valid_procedures r
        WHERE r.patient_id = c.patient_id AND r.procedure_date = c.claim_date
    ) AS related_procedures
    FROM enriched_pairs c
)
SELECT claim_id, patient_id, claim_amount, claim_date, claim_status,
    (DATE '2025-01-01' - claim_date)::INTEGER AS days_since_claim,
    age, gender, city, nullif(state, '') AS state, related_procedures, age_group,
    related_procedures + claim_amount / 1000 AS claim_complexity
FROM counted
