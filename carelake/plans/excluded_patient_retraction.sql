-- uses: activity_totals
WITH listed AS (
    SELECT patient_id, min(delivery_date) AS listed_on FROM problematic_patients GROUP BY patient_id
)
SELECT patient_id, listed_on, count(*) AS patient_rows,
    coalesce(sum(total_claims), 0)::BIGINT AS claim_rows,
    coalesce(sum(total_claim_amount), 0) AS claim_amount,
    coalesce(sum(total_procedures), 0)::BIGINT AS procedure_rows
FROM listed JOIN patients USING (patient_id) LEFT JOIN activity_totals USING (patient_id)
WHERE listed_on > DATE '2024-06-30' AND patient_id <> ''
  AND first_name IS NOT NULL AND last_name IS NOT NULL AND age BETWEEN 0 AND 120
GROUP BY patient_id, listed_on
