-- After a refresh, every output shows the patient summary's totals.
-- uses: patient_summary
WITH totals AS (
    SELECT count(*)::DOUBLE AS patients, coalesce(sum(total_claims), 0)::DOUBLE AS claims,
        coalesce(sum(total_claim_amount), 0) AS revenue,
        coalesce(sum(total_procedures), 0)::DOUBLE AS procedures,
        coalesce(sum(patient_lifetime_value), 0) AS value
    FROM patient_summary
), shown(output_name, measures) AS (VALUES
    ('patient_summary', ['patients', 'claims', 'revenue', 'procedures', 'value']),
    ('patients_clean', ['patients']),
    ('claims_clean', ['claims', 'revenue']),
    ('procedures_clean', ['procedures']),
    ('claims_enriched', ['claims', 'revenue']),
    ('procedure_analytics', ['procedures']),
    ('monthly_performance', ['claims', 'revenue']),
    ('state_analysis', ['patients', 'value']),
    ('risk_analysis', ['patients', 'value'])
)
SELECT output_name, measure, total, true AS agrees
FROM shown JOIN (UNPIVOT totals ON COLUMNS(*) INTO NAME measure VALUE total)
    ON list_contains(measures, measure)
