WITH cells AS (
    SELECT 'patients' AS table_name, * FROM (
        SELECT patient_id, first_name, last_name, age::VARCHAR AS age, gender, city, state
        FROM patients
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'insurance_claims', * FROM (
        SELECT claim_id, patient_id, claim_date::VARCHAR AS claim_date, claim_status,
            IF(claim_amount = 0, '0', claim_amount::VARCHAR) AS claim_amount
        FROM insurance_claims
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'medical_procedures', * FROM (
        SELECT procedure_id, patient_id, procedure_code, procedure_name,
            procedure_date::VARCHAR AS procedure_date
        FROM medical_procedures
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'problematic_patients', * FROM (
        SELECT patient_id, issue_type, issue_description FROM problematic_patients
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), fields AS (
    SELECT table_name, unnest(names) AS column_name FROM (VALUES
        ('patients', ['patient_id', 'first_name', 'last_name', 'age', 'gender', 'city', 'state']),
        ('insurance_claims',
            ['claim_id', 'patient_id', 'claim_amount', 'claim_date', 'claim_status']),
        ('medical_procedures',
            ['procedure_id', 'patient_id', 'procedure_code', 'procedure_name', 'procedure_date']),
        ('problematic_patients', ['patient_id', 'issue_type', 'issue_description'])
    ) feeds(table_name, names)
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS frequency
    FROM cells
)
SELECT table_name, column_name, count(frequency) AS row_count,
    count(frequency) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    coalesce(max(frequency), 0) AS top_frequency,
    CASE WHEN is_text THEN count(*) FILTER (trim(value, ' ') = '') END AS blank_count,
    CASE WHEN is_text THEN max(length(value)) END::INTEGER AS max_length
FROM (
    SELECT *, column_name NOT IN ('age', 'claim_amount', 'claim_date', 'procedure_date') AS is_text
    FROM fields
) LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
