-- The procedure rows that pass all rules, with their name standardised.
SELECT * REPLACE (
    array_to_string(list_transform(string_split(trim(procedure_name, ' '), ' '),
        lambda word: upper(word[1]) || lower(word[2:])), ' ') AS procedure_name)
FROM medical_procedures
WHERE procedure_id IS NOT NULL AND patient_id IS NOT NULL AND procedure_code IS NOT NULL
