-- uses: procedures_clean, admitted_patients, valid_claims
SELECT r.*, age, gender,
    (SELECT avg(claim_amount) FROM valid_claims c WHERE c.patient_id = r.patient_id)
        AS avg_patient_claim,
    strftime(procedure_date, '%Y-%m') AS procedure_month,
    year(procedure_date)::INTEGER AS procedure_year
FROM procedures_clean r JOIN admitted_patients USING (patient_id)
