-- uses: checked_rows, admitted_patients
WITH claims AS (
    SELECT strftime(service_date, '%Y-%m') AS month, claim_amount,
        CASE WHEN len(failed_rules) = 0 THEN
            (SELECT count(*) FROM admitted_patients p WHERE p.patient_id = c.patient_id) END AS k
    FROM checked_rows c WHERE feed = 'claims'
)
SELECT month, count(*) AS raw_rows,
    count(*) FILTER (k IS NULL) AS rejected_rows,
    count(*) FILTER (k = 0) AS unmatched_rows,
    coalesce(sum(k - 1) FILTER (k > 1), 0)::BIGINT AS extra_rows,
    coalesce(sum(k), 0)::BIGINT AS reported_rows,
    coalesce(sum(claim_amount) FILTER (k IS NOT NULL), 0) AS clean_amount,
    coalesce(sum(claim_amount) FILTER (k = 0), 0) AS unmatched_amount,
    coalesce(sum(claim_amount * (k - 1)) FILTER (k > 1), 0) AS extra_amount,
    coalesce(sum(claim_amount * k), 0) AS reported_amount
FROM claims GROUP BY month
