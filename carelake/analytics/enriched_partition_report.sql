-- uses: enriched_pairs
SELECT state, claim_status, count(*) AS total_claims, sum(claim_amount) AS total_amount,
    count(DISTINCT patient_id) AS unique_patients
FROM enriched_pairs WHERE age >= 65 AND state IN ('VQ', 'BZ', '01')
GROUP BY state, claim_status
