-- uses: activity_totals
WITH entries AS (
    SELECT issue_type, patient_id, count(*) AS entries FROM problematic_patients GROUP BY ALL
)
SELECT issue_type, sum(entries)::BIGINT AS entries,
    count(patient_id) AS listed_ids,
    count(*) FILTER (patient_id IN (SELECT patient_id FROM patients)) AS known_ids,
    coalesce(sum(total_claims), 0)::BIGINT AS withheld_claims,
    coalesce(sum(total_claim_amount), 0) AS withheld_amount,
    coalesce(sum(total_procedures), 0)::BIGINT AS withheld_procedures
FROM entries LEFT JOIN activity_totals USING (patient_id)
GROUP BY issue_type
