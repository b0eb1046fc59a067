-- uses: valid_claims
WITH open_claims AS (
    SELECT max(claim_amount) AS amount, DATE '2025-01-01' - min(claim_date) AS days
    FROM valid_claims
    WHERE claim_status = 'PENDING' AND claim_id NOT IN (
        SELECT claim_id FROM valid_claims WHERE claim_status IN ('APPROVED', 'DENIED'))
    GROUP BY claim_id
)
SELECT CASE WHEN days > 90 THEN 'OVER_90' WHEN days > 60 THEN '61-90' WHEN days > 30 THEN '31-60'
        WHEN days >= 0 THEN '0-30' WHEN days < 0 THEN 'FUTURE' ELSE 'UNDATED' END AS age_bucket,
    count(*) AS open_claims, sum(amount) AS open_amount, avg(days) AS avg_days_since_claim
FROM open_claims GROUP BY age_bucket
