-- uses: enriched_pairs
SELECT state, age_group,
    (row_number() OVER (stratum ORDER BY sha256(claim_id)))::INTEGER AS draw_no,
    claim_id, max(claim_amount) AS claim_amount, count(*) OVER stratum AS stratum_size,
    stratum_size / least(stratum_size, 25) AS sample_weight
FROM enriched_pairs
GROUP BY state, age_group, claim_id
WINDOW stratum AS (PARTITION BY state, age_group)
QUALIFY draw_no <= 25
