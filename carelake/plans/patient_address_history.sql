-- uses: admitted_patients
WITH daily AS (
    SELECT patient_id, city, state, delivery_date AS valid_from FROM admitted_patients
    QUALIFY 1 = row_number() OVER (
        PARTITION BY patient_id, delivery_date ORDER BY state NULLS LAST, city NULLS LAST)
), moves AS (
    SELECT * FROM daily
    WINDOW earlier AS (PARTITION BY patient_id ORDER BY valid_from)
    QUALIFY row_number() OVER earlier = 1 OR city IS DISTINCT FROM lag(city) OVER earlier
        OR state IS DISTINCT FROM lag(state) OVER earlier
)
SELECT patient_id, (row_number() OVER versions)::INTEGER AS version_no, city, state, valid_from,
    lead(valid_from) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM moves
WINDOW versions AS (PARTITION BY patient_id ORDER BY valid_from)
