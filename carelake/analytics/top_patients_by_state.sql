-- uses: patient_summary
SELECT state,
    row_number() OVER (
        PARTITION BY state ORDER BY round(patient_lifetime_value, 2) DESC, patient_id
    )::INTEGER AS patient_rank,
    * EXCLUDE (state)
FROM (
    SELECT DISTINCT state, patient_id, total_claim_amount, total_procedures, patient_lifetime_value
    FROM patient_summary
)
QUALIFY patient_rank <= 10
