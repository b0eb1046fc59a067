-- uses: enriched_pairs
SELECT grouping(state, age_group, gender)::INTEGER AS rollup_level, state, age_group, gender,
    count(*) AS total_claims, sum(claim_amount) AS total_revenue,
    count(DISTINCT patient_id) AS unique_patients,
    100 * count(*) FILTER (claim_status = 'APPROVED') / count(*) AS approval_rate
FROM enriched_pairs
GROUP BY CUBE (state, age_group, gender) HAVING count(*) > 0
