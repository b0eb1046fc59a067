-- uses: checked_rows
WITH rules AS (
    SELECT feed, unnest(names) AS rule_name FROM (VALUES
        ('patients',
            ['MISSING_ID', 'MISSING_FIRST_NAME', 'MISSING_LAST_NAME', 'BAD_AGE', 'LISTED']),
        ('claims', ['MISSING_ID', 'MISSING_PATIENT', 'BAD_AMOUNT']),
        ('procedures', ['MISSING_ID', 'MISSING_PATIENT', 'MISSING_CODE'])) feeds(feed, names)
)
SELECT feed, rule_name,
    count(failed_rules) AS rows_checked,
    count(*) FILTER (list_contains(failed_rules, rule_name)) AS rows_failed,
    count(*) FILTER (failed_rules = [rule_name]) AS sole_failures,
    100 * rows_failed / nullif(rows_checked, 0) AS failure_rate
FROM rules LEFT JOIN checked_rows USING (feed)
GROUP BY feed, rule_name
