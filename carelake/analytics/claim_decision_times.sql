-- uses: valid_claims
WITH openings AS (
    SELECT claim_id, min(delivery_date) AS opened FROM valid_claims
    WHERE claim_status = 'PENDING' GROUP BY claim_id
), outcomes AS (
    SELECT opened, coalesce(claim_status, 'OPEN') AS outcome,
        (delivery_date - opened)::INTEGER AS days
    FROM openings o LEFT JOIN valid_claims d ON d.claim_id = o.claim_id
        AND claim_status IN ('APPROVED', 'DENIED') AND delivery_date >= opened
    QUALIFY 1 = row_number() OVER (PARTITION BY o.claim_id ORDER BY delivery_date, claim_status)
)
SELECT strftime(opened, '%Y-%m') AS opened_month, outcome, count(*) AS claim_count,
    avg(days) AS avg_days, list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    max(days) AS max_days
FROM outcomes GROUP BY opened_month, outcome
