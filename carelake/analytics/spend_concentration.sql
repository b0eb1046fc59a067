-- uses: patient_summary
WITH placed AS (
    SELECT spend, row_number() OVER (ORDER BY spend DESC) AS place, count(*) OVER () AS n
    FROM (SELECT DISTINCT patient_id, total_claim_amount AS spend FROM patient_summary)
), buckets AS (
    SELECT ((100 * place + n - 1) // n)::INTEGER AS bucket, count(*) AS patient_count,
        sum(spend) AS total_spend, min(spend) AS min_spend, max(spend) AS max_spend
    FROM placed GROUP BY bucket
)
SELECT *, sum(total_spend) OVER (ORDER BY bucket) / nullif(sum(total_spend) OVER (), 0)
    AS cumulative_share
FROM buckets
