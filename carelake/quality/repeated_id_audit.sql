WITH records AS (
    SELECT 'patients' AS feed, patient_id AS record_id, delivery_date,
        [first_name, last_name, age::VARCHAR, gender, city, state] AS fields
    FROM patients
    UNION ALL
    SELECT 'claims', claim_id, delivery_date,
        [patient_id, IF(claim_amount = 0, '0', claim_amount::VARCHAR), claim_date::VARCHAR,
            claim_status]
    FROM insurance_claims
    UNION ALL
    SELECT 'procedures', procedure_id, delivery_date,
        [patient_id, procedure_code, procedure_name, procedure_date::VARCHAR]
    FROM medical_procedures
)
SELECT feed, record_id, count(*) AS row_count, count(DISTINCT fields) AS versions,
    min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery
FROM records WHERE record_id IS NOT NULL
GROUP BY feed, record_id HAVING count(*) > 1
