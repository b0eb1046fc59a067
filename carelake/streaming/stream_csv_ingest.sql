-- uses: split_lines
SELECT file_path, feed, count(*) FILTER (reason IS NULL) AS rows_landed,
    count(reason) AS lines_set_aside,
    count(DISTINCT fields[IF(feed IN ('claims', 'procedures'), 2, 1)]) FILTER (reason IS NULL)
        AS patient_ids
FROM split_lines GROUP BY file_path, feed
