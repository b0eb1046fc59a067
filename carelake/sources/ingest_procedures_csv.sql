-- uses: split_lines
SELECT fields[1] AS procedure_id, fields[2] AS patient_id, fields[3] AS procedure_code,
    fields[4] AS procedure_name, try_cast(fields[5] AS DATE) AS procedure_date
FROM split_lines WHERE feed = 'procedures' AND reason IS NULL
