-- uses: ingest_patients_csv
WITH typed AS (
    SELECT feed, file_path, fields[IF(feed IN ('claims', 'procedures'), 2, 1)] AS patient_id,
        list_transform(fields, lambda field, place: CASE
            WHEN feed = 'patients' AND place = 4 THEN try_cast(field AS INTEGER)::VARCHAR
            WHEN feed = 'claims' AND place = 3 THEN (try_cast(field AS DOUBLE) + 0)::VARCHAR
            ELSE field END) AS content
    FROM split_lines WHERE reason IS NULL
), resent AS (
    SELECT feed, sum(copies) - max(copies) AS copies
    FROM (SELECT feed, content, count(*) AS copies FROM typed GROUP BY feed, content, file_path)
    GROUP BY feed, content
), counted AS (
    SELECT name AS feed,
        (SELECT count(*) FROM landing_file_audit WHERE feed = name AND file_status = 'ACCEPTED')
            AS accepted_files,
        (SELECT count(*) FROM landing_file_audit WHERE feed = name AND file_status = 'BAD_HEADER')
            AS refused_files,
        (SELECT count(*) FROM typed WHERE feed = name) AS loadable_rows,
        (SELECT count(reason) FROM split_lines WHERE feed = name) AS malformed_lines,
        (SELECT coalesce(sum(copies), 0)::BIGINT FROM resent WHERE feed = name) AS resent_rows,
        (SELECT count(patient_id) FROM typed ANTI JOIN ingest_patients_csv USING (patient_id)
            WHERE feed = name) AS unknown_patient_rows
    FROM unnest(['patients', 'claims', 'procedures', 'problem_list']) feeds(name)
)
SELECT *, loadable_rows > 0 AND refused_files = 0 AS ready FROM counted
