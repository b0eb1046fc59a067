-- uses: enriched_pairs
SELECT age_group, month(claim_date)::INTEGER AS month_of_year, count(*) AS total_claims,
    sum(claim_amount) AS total_revenue, avg(claim_amount) AS avg_claim_amount,
    12 * count(*) / sum(count(*)) OVER whole_year AS claims_index,
    12 * sum(claim_amount) / sum(sum(claim_amount)) OVER whole_year AS revenue_index
FROM enriched_pairs WHERE claim_date IS NOT NULL
GROUP BY age_group, month_of_year
WINDOW whole_year AS (PARTITION BY age_group)
