-- uses: enriched_pairs
WITH placed AS (
    SELECT *, row_number() OVER (peers ORDER BY claim_amount) AS place, count(*) OVER peers AS n
    FROM enriched_pairs WINDOW peers AS (PARTITION BY state, age_group)
), fenced AS (
    SELECT claim_id, patient_id, claim_amount, state, age_group,
        max(claim_amount) FILTER (place = (n + 3) // 4) OVER peers AS q1,
        max(claim_amount) FILTER (place = (3 * n + 3) // 4) OVER peers AS q3
    FROM placed WINDOW peers AS (PARTITION BY state, age_group)
)
SELECT *, q3 + 3 * (q3 - q1) AS upper_fence FROM fenced WHERE claim_amount > upper_fence
