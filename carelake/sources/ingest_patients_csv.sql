-- uses: split_lines
SELECT fields[1] AS patient_id, fields[2] AS first_name, fields[3] AS last_name,
    try_cast(fields[4] AS INTEGER) AS age, fields[5] AS gender, fields[6] AS city,
    fields[7] AS state
FROM split_lines WHERE feed = 'patients' AND reason IS NULL
