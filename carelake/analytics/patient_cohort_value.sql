-- uses: admitted_patients, valid_claims
WITH dated AS (
    SELECT *, min(claim_date) OVER (PARTITION BY patient_id) AS first_date
    FROM valid_claims SEMI JOIN admitted_patients USING (patient_id) WHERE claim_date IS NOT NULL
), sizes AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort_month, count(DISTINCT patient_id) AS cohort_size
    FROM dated GROUP BY ALL
), cells AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort_month,
        date_diff('month', first_date, claim_date)::INTEGER AS months_since,
        count(DISTINCT patient_id) AS active_patients, sum(claim_amount) AS revenue
    FROM dated GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, active_patients,
    active_patients / cohort_size AS retention, revenue,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size
        AS cumulative_revenue_per_patient
FROM cells JOIN sizes USING (cohort_month)
