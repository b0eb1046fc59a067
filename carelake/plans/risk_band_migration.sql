-- uses: early_patients, patient_summary
WITH earlier AS (
    SELECT patient_id, coalesce(sum(claim_amount::DECIMAL(18, 8))
        FILTER (delivery_date <= DATE '2024-06-30'), 0)::DOUBLE AS spend
    FROM (SELECT DISTINCT patient_id FROM early_patients) LEFT JOIN valid_claims USING (patient_id)
    GROUP BY patient_id
), later AS (
    SELECT DISTINCT patient_id, patient_risk_score, total_claim_amount FROM patient_summary
)
SELECT CASE WHEN spend IS NULL THEN 'ABSENT' WHEN spend > 50000 THEN 'HIGH'
        WHEN spend > 10000 THEN 'MEDIUM' ELSE 'LOW' END AS band_before,
    coalesce(patient_risk_score, 'ABSENT') AS band_after, count(*) AS patient_count,
    coalesce(sum(spend), 0) AS spend_before, coalesce(sum(total_claim_amount), 0) AS spend_after
FROM earlier FULL JOIN later USING (patient_id)
GROUP BY band_before, band_after
