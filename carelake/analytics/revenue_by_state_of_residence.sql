-- uses: claims_upsert, patient_address_history
SELECT state, year(claim_date)::INTEGER AS claim_year, count(*) AS total_claims,
    sum(claim_amount) AS total_revenue, count(*) FILTER (NOT is_current) AS claims_at_former_address
FROM claims_upsert JOIN patient_address_history USING (patient_id)
WHERE claim_date IS NOT NULL
  AND (version_no = 1 OR claim_date >= valid_from) AND (is_current OR claim_date < valid_to)
GROUP BY state, claim_year
