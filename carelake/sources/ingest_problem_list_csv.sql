-- uses: split_lines
SELECT fields[1] AS patient_id, fields[2] AS issue_type, fields[3] AS issue_description
FROM split_lines WHERE feed = 'problem_list' AND reason IS NULL
