-- uses: patients_clean, activity_totals
SELECT p.*, coalesce(t.total_claims, 0) AS total_claims,
    coalesce(t.total_claim_amount, 0) AS total_claim_amount,
    coalesce(t.total_claim_amount / nullif(t.total_claims, 0), 0) AS avg_claim_amount,
    last_claim_date, first_claim_date,
    coalesce(t.total_procedures, 0) AS total_procedures, procedure_codes, last_procedure_date,
    CASE WHEN t.total_claim_amount > 50000 THEN 'HIGH'
        WHEN t.total_claim_amount > 10000 THEN 'MEDIUM' ELSE 'LOW' END AS patient_risk_score,
    coalesce(t.total_claim_amount + 500 * t.total_procedures, 0) AS patient_lifetime_value
FROM patients_clean p LEFT JOIN activity_totals t USING (patient_id)
