-- uses: enriched_pairs
SELECT month, count(*) AS total_claims, sum(claim_amount) AS total_revenue,
    avg(claim_amount) AS avg_claim_amount, count(DISTINCT patient_id) AS unique_patients,
    count(*) FILTER (claim_status = 'APPROVED') AS approved_claims,
    count(*) FILTER (claim_status = 'DENIED') AS denied_claims,
    100 * approved_claims / total_claims AS approval_rate,
    total_revenue / unique_patients AS revenue_per_patient
FROM enriched_pairs GROUP BY month
