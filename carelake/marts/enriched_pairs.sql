-- Each valid claim with each admitted row of its patient, before it is stored.
-- uses: admitted_patients, valid_claims
SELECT c.*, strftime(claim_date, '%Y-%m') AS month, age, gender, city, state,
    CASE WHEN age >= 65 THEN 'SENIOR' WHEN age >= 18 THEN 'ADULT' ELSE 'PEDIATRIC' END AS age_group
FROM valid_claims c JOIN admitted_patients USING (patient_id)
