-- The claim rows that pass all rules, with their status standardised.
SELECT * REPLACE (upper(trim(claim_status, ' ')) AS claim_status) FROM insurance_claims
WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL
  AND NOT isnan(claim_amount) AND claim_amount > 0 AND claim_amount < 1000000
