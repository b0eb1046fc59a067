WITH feeds(feed, folder, header) AS (VALUES
    ('patients', 'raw-data/patients/', 'patient_id,first_name,last_name,age,gender,city,state'),
    ('claims', 'raw-data/claims/', 'claim_id,patient_id,claim_amount,claim_date,claim_status'),
    ('procedures', 'raw-data/procedures/',
        'procedure_id,patient_id,procedure_code,procedure_name,procedure_date'),
    ('problem_list', 'raw-data-quality/', 'patient_id,issue_type,issue_description')
), listing AS (
    SELECT file_path, max(line_text) FILTER (line_no = 1) AS first_line,
        count(*) FILTER (line_no > 1 AND trim(line_text, ' ') <> '') AS data_lines
    FROM landing_lines GROUP BY file_path
)
SELECT file_path, feed, data_lines, CASE
    WHEN feed IS NULL OR NOT ends_with(file_path, '.csv') THEN 'IGNORED'
    WHEN first_line IS DISTINCT FROM header THEN 'BAD_HEADER'
    WHEN data_lines = 0 THEN 'EMPTY'
    ELSE 'ACCEPTED' END AS file_status
FROM listing LEFT JOIN feeds ON starts_with(file_path, folder)
