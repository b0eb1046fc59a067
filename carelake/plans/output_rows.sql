-- Every row of the nine outputs with its partition values and its control value.
-- uses: patients_clean, claims_clean, procedures_clean, patient_summary, claims_enriched
-- uses: procedure_analytics, monthly_performance, state_analysis, risk_analysis
SELECT 'patients_clean' AS output_name, NULL::VARCHAR AS partition_1, NULL::VARCHAR AS partition_2,
    age::DOUBLE AS control_value
FROM patients_clean
UNION ALL SELECT 'claims_clean', claim_status, NULL, claim_amount FROM claims_clean
UNION ALL SELECT 'procedures_clean', NULL, NULL, length(procedure_name) FROM procedures_clean
UNION ALL SELECT 'patient_summary', patient_risk_score, NULL, patient_lifetime_value
    FROM patient_summary
UNION ALL SELECT 'claims_enriched', age_group, state, claim_complexity FROM claims_enriched
UNION ALL SELECT 'procedure_analytics', procedure_year::VARCHAR, NULL, avg_patient_claim
    FROM procedure_analytics
UNION ALL SELECT 'monthly_performance', NULL, NULL, total_revenue FROM monthly_performance
UNION ALL SELECT 'state_analysis', NULL, NULL, total_state_value FROM state_analysis
UNION ALL SELECT 'risk_analysis', NULL, NULL, total_value FROM risk_analysis
