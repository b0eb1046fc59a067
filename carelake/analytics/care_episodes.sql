-- uses: admitted_patients, valid_claims, valid_procedures
WITH events AS (
    SELECT * FROM (
        SELECT patient_id, claim_date AS day, claim_amount FROM valid_claims
        UNION ALL SELECT patient_id, procedure_date, NULL FROM valid_procedures
    ) SEMI JOIN admitted_patients USING (patient_id)
    WHERE day IS NOT NULL
), starts AS (
    SELECT patient_id, day AS start_date FROM events
    QUALIFY coalesce(day - lag(day) OVER (PARTITION BY patient_id ORDER BY day) > 30, true)
)
SELECT e.patient_id,
    row_number() OVER (PARTITION BY e.patient_id ORDER BY start_date)::INTEGER AS episode_no,
    start_date, max(day) AS end_date, count(DISTINCT day) AS active_days,
    count(claim_amount) AS total_claims, coalesce(sum(claim_amount), 0) AS total_claim_amount,
    count(*) - count(claim_amount) AS total_procedures
FROM events e ASOF JOIN starts s ON e.patient_id = s.patient_id AND e.day >= s.start_date
GROUP BY e.patient_id, start_date
