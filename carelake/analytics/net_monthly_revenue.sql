-- uses: enriched_pairs, claims_upsert
WITH counted AS (
    SELECT false AS net, month, claim_amount, claim_status FROM enriched_pairs
    UNION ALL
    SELECT true, strftime(claim_date, '%Y-%m'), claim_amount, claim_status
    FROM claims_upsert SEMI JOIN admitted_patients USING (patient_id)
)
SELECT month, count(*) FILTER (NOT net) AS published_claims,
    sum(IF(net, 0, claim_amount)) AS published_revenue,
    count(*) FILTER (net) AS net_claims, sum(IF(net, claim_amount, 0)) AS net_revenue,
    sum(IF(net AND claim_status = 'APPROVED', claim_amount, 0)) AS approved_revenue
FROM counted GROUP BY month
