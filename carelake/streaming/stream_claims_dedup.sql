-- uses: valid_claims
SELECT DISTINCT claim_id, patient_id, claim_amount, claim_date, claim_status FROM valid_claims
