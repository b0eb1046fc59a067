-- uses: early_patients, enriched_pairs
WITH runs AS (
    SELECT true AS early, strftime(claim_date, '%Y-%m') AS month, patient_id, claim_amount
    FROM valid_claims c JOIN early_patients USING (patient_id)
    WHERE c.delivery_date <= DATE '2024-06-30'
    UNION ALL SELECT false, month, patient_id, claim_amount FROM enriched_pairs
)
SELECT month, count(*) FILTER (early) AS claims_before, count(*) FILTER (NOT early) AS claims_after,
    coalesce(sum(claim_amount) FILTER (early), 0) AS revenue_before,
    coalesce(sum(claim_amount) FILTER (NOT early), 0) AS revenue_after,
    count(DISTINCT patient_id) FILTER (early) AS patients_before,
    count(DISTINCT patient_id) FILTER (NOT early) AS patients_after,
    CASE WHEN claims_before = 0 THEN 'NEW' WHEN claims_after = 0 THEN 'REMOVED'
        WHEN claims_before = claims_after AND patients_before = patients_after
            AND round(revenue_before, 2) = round(revenue_after, 2) THEN 'SAME'
        ELSE 'RESTATED' END AS change_type
FROM runs GROUP BY month
