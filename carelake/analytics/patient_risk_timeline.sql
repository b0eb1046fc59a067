-- uses: admitted_patients, valid_claims
WITH days AS (
    SELECT patient_id, claim_date, sum(claim_amount) AS day_amount
    FROM valid_claims SEMI JOIN admitted_patients USING (patient_id)
    WHERE claim_date IS NOT NULL GROUP BY ALL
), running AS (
    SELECT d.*, sum(e.day_amount) AS cumulative_amount,
        sum(e.day_amount) FILTER (e.claim_date >= d.claim_date - 364) AS trailing_year_amount
    FROM days d JOIN days e ON e.patient_id = d.patient_id AND e.claim_date <= d.claim_date
    GROUP BY ALL
), banded AS (
    SELECT *, 1 + (round(cumulative_amount, 2) > 10000)::INTEGER
        + (round(cumulative_amount, 2) > 50000)::INTEGER AS band
    FROM running
)
SELECT * EXCLUDE (band), ['LOW', 'MEDIUM', 'HIGH'][band] AS patient_risk_score,
    band > lag(band, 1, 1) OVER (PARTITION BY patient_id ORDER BY claim_date) AS band_rose
FROM banded
