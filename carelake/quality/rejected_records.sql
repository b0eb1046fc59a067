-- uses: checked_rows
SELECT feed, record_id, patient_id, delivery_date, failed_rules
FROM checked_rows WHERE len(failed_rules) > 0
