-- uses: patient_summary
SELECT patient_risk_score, count(*) AS patient_count, avg(total_claim_amount) AS avg_claims,
    avg(total_procedures) AS avg_procedures, sum(patient_lifetime_value) AS total_value
FROM patient_summary GROUP BY patient_risk_score
