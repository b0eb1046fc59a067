-- uses: patient_summary
WITH cities AS (
    SELECT state, city, count(*) AS patient_count,
        count(*) FILTER (total_claim_amount > 50000) AS high_risk_patients,
        sum(patient_lifetime_value) AS total_city_value
    FROM patient_summary GROUP BY state, city
)
SELECT *, total_city_value / nullif(sum(total_city_value) OVER whole_state, 0) AS state_share,
    row_number() OVER (
        whole_state ORDER BY round(total_city_value, 2) DESC, city NULLS FIRST
    )::INTEGER AS city_rank
FROM cities WINDOW whole_state AS (PARTITION BY state)
