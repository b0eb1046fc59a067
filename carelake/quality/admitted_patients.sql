-- The raw patient rows that pass all rules.
SELECT * FROM patients p
WHERE length(patient_id) > 0 AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND age >= 0 AND age <= 120
  AND NOT EXISTS (SELECT 1 FROM problematic_patients l WHERE l.patient_id = p.patient_id)
