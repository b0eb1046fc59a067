-- The patient rows that a run on the cut-off day admits.
SELECT * FROM patients p
WHERE delivery_date <= DATE '2024-06-30' AND patient_id <> ''
  AND first_name IS NOT NULL AND last_name IS NOT NULL AND age BETWEEN 0 AND 120
  AND NOT EXISTS (
    SELECT 1 FROM problematic_patients l
    WHERE l.patient_id = p.patient_id AND l.delivery_date <= DATE '2024-06-30')
