-- uses: valid_claims
SELECT claim_id, patient_id, claim_amount, claim_date, nullif(claim_status, '') AS claim_status,
    (DATE '2025-01-01' - claim_date)::INTEGER AS days_since_claim
FROM valid_claims
