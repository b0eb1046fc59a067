-- The data lines of the accepted files with their unquoted fields and, if malformed, a reason.
-- uses: landing_file_audit
WITH cut AS (
    SELECT feed, file_path, line_text,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw
    FROM landing_lines JOIN landing_file_audit USING (file_path)
    WHERE file_status = 'ACCEPTED' AND line_no > 1 AND trim(line_text, ' ') <> ''
), unquoted AS (
    SELECT *, list_transform(raw, lambda field:
        nullif(IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM cut
)
SELECT feed, file_path, line_text, fields, CASE
    WHEN array_to_string(raw, ',') <> line_text
        OR len(fields) <> CASE feed WHEN 'patients' THEN 7 WHEN 'problem_list' THEN 3 ELSE 5 END
        THEN 'FIELD_COUNT'
    WHEN feed = 'patients' AND NOT regexp_full_match(fields[4], '-?\d{1,9}') THEN 'BAD_VALUE'
    WHEN feed = 'claims' AND NOT regexp_full_match(fields[3], '-?\d+(\.\d+)?') THEN 'BAD_VALUE'
    WHEN day IS NOT NULL AND (NOT regexp_full_match(day, '\d{4}-\d\d-\d\d')
        OR try_cast(day AS DATE)::VARCHAR IS DISTINCT FROM day) THEN 'BAD_VALUE'
    END AS reason
FROM (
    SELECT *, CASE feed WHEN 'claims' THEN fields[4] WHEN 'procedures' THEN fields[5] END AS day
    FROM unquoted
)
