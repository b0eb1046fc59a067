-- uses: patient_summary
SELECT patient_id, age, state, total_claims, total_claim_amount, avg_claim_amount, last_claim_date,
    total_procedures, procedure_codes, patient_risk_score, patient_lifetime_value
FROM patient_summary
