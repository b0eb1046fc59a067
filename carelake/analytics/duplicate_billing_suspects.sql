-- uses: valid_claims
SELECT patient_id, claim_date, claim_amount, count(DISTINCT claim_id) AS claim_count,
    min(claim_id) AS first_claim_id, max(claim_id) AS last_claim_id,
    claim_amount * (claim_count - 1) AS excess_amount
FROM valid_claims WHERE claim_date IS NOT NULL
GROUP BY patient_id, claim_date, claim_amount HAVING claim_count > 1
