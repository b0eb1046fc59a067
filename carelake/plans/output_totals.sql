-- The nine outputs with their shape, row count and control total.
-- uses: output_rows
SELECT shapes.*, count(o.output_name) AS row_count, coalesce(sum(control_value), 0) AS control_total
FROM (VALUES
    ('patients_clean', 9, ''),
    ('claims_clean', 6, 'claim_status'),
    ('procedures_clean', 5, ''),
    ('patient_summary', 19, 'patient_risk_score'),
    ('claims_enriched', 13, 'age_group,state'),
    ('procedure_analytics', 10, 'procedure_year'),
    ('monthly_performance', 9, ''),
    ('state_analysis', 6, ''),
    ('risk_analysis', 5, '')
) shapes(output_name, column_count, partition_columns)
LEFT JOIN output_rows o ON o.output_name = shapes.output_name
GROUP BY ALL
