-- uses: patient_summary
SELECT state, count(*) AS patient_count, avg(total_claim_amount) AS avg_claim_per_patient,
    avg(age) AS avg_age, sum(patient_lifetime_value) AS total_state_value,
    row_number() OVER (
        ORDER BY sum(patient_lifetime_value::DECIMAL(30, 6)) DESC, state NULLS FIRST
    )::INTEGER AS state_rank
FROM patient_summary GROUP BY state
