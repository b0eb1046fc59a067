-- uses: patient_summary
SELECT DISTINCT patient_id, total_claims, total_claim_amount, total_procedures,
    greatest(last_claim_date, last_procedure_date) AS last_activity_date,
    patient_risk_score, patient_lifetime_value
FROM patient_summary WHERE total_claims + total_procedures > 0
