-- uses: valid_procedures
SELECT procedure_id, patient_id, procedure_code, procedure_name, procedure_date
FROM valid_procedures
