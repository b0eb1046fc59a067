-- uses: checked_rows
SELECT patient_id, first_name, last_name, age, delivery_date,
    (5 - len(failed_rules))::INTEGER AS rules_passed,
    (100 - 20 * len(failed_rules))::DOUBLE AS data_quality_score,
    len(failed_rules) = 0 AS accepted
FROM checked_rows WHERE feed = 'patients'
