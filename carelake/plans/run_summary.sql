-- uses: checked_rows
SELECT feed, count(failed_rules) AS rows_read,
    count(*) FILTER (len(failed_rules) = 0) AS rows_processed,
    count(*) FILTER (len(failed_rules) > 0) AS rows_rejected
FROM (VALUES ('patients'), ('claims'), ('procedures')) feeds(feed)
LEFT JOIN checked_rows USING (feed)
GROUP BY feed
