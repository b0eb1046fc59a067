-- uses: split_lines
SELECT fields[1] AS claim_id, fields[2] AS patient_id,
    try_cast(fields[3] AS DOUBLE) AS claim_amount, try_cast(fields[4] AS DATE) AS claim_date,
    fields[5] AS claim_status
FROM split_lines WHERE feed = 'claims' AND reason IS NULL
