-- Every raw row of the three validated feeds with the rules that it fails.
SELECT * REPLACE (list_sort(list_filter(failed_rules, lambda r: r IS NOT NULL)) AS failed_rules)
FROM (
    SELECT 'patients' AS feed, patient_id AS record_id, patient_id, delivery_date, [
        CASE WHEN patient_id IS NULL OR patient_id = '' THEN 'MISSING_ID' END,
        CASE WHEN first_name IS NULL THEN 'MISSING_FIRST_NAME' END,
        CASE WHEN last_name IS NULL THEN 'MISSING_LAST_NAME' END,
        CASE WHEN age IS NULL OR age < 0 OR age > 120 THEN 'BAD_AGE' END,
        CASE WHEN patient_id IN (SELECT patient_id FROM problematic_patients) THEN 'LISTED' END
    ] AS failed_rules, first_name, last_name, age
    FROM patients
    UNION ALL BY NAME
    SELECT 'claims' AS feed, claim_id AS record_id, patient_id, delivery_date, [
        CASE WHEN claim_id IS NULL THEN 'MISSING_ID' END,
        CASE WHEN patient_id IS NULL THEN 'MISSING_PATIENT' END,
        CASE WHEN claim_amount IS NULL OR isnan(claim_amount)
            OR claim_amount <= 0 OR claim_amount >= 1000000 THEN 'BAD_AMOUNT' END
    ] AS failed_rules, claim_date AS service_date, claim_amount
    FROM insurance_claims
    UNION ALL BY NAME
    SELECT 'procedures' AS feed, procedure_id AS record_id, patient_id, delivery_date, [
        CASE WHEN procedure_id IS NULL THEN 'MISSING_ID' END,
        CASE WHEN patient_id IS NULL THEN 'MISSING_PATIENT' END,
        CASE WHEN procedure_code IS NULL THEN 'MISSING_CODE' END
    ] AS failed_rules, procedure_date AS service_date
    FROM medical_procedures
)
