-- uses: valid_claims
SELECT *, min(delivery_date) OVER (PARTITION BY claim_id) AS first_delivery
FROM (SELECT * REPLACE (nullif(claim_status, '') AS claim_status) FROM valid_claims)
QUALIFY 1 = row_number() OVER (
    PARTITION BY claim_id
    ORDER BY delivery_date DESC, claim_status NULLS LAST, claim_amount, claim_date NULLS LAST,
        patient_id)
