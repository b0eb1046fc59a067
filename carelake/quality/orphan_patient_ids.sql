-- uses: activity_totals, admitted_patients
WITH orphans AS (
    SELECT *, CASE
        WHEN patient_id IN (SELECT patient_id FROM problematic_patients) THEN 'LISTED'
        WHEN patient_id IN (SELECT patient_id FROM patients) THEN 'REJECTED'
        ELSE 'UNKNOWN' END AS reason
    FROM activity_totals ANTI JOIN admitted_patients USING (patient_id)
)
SELECT patient_id, reason, total_claims, total_claim_amount AS total_amount, total_procedures,
    CASE WHEN reason = 'UNKNOWN' THEN (
        SELECT min(p.patient_id) FROM admitted_patients p
        WHERE upper(trim(p.patient_id, ' ')) = upper(trim(o.patient_id, ' '))
    ) END AS likely_patient_id
FROM orphans o
