-- uses: claims_enriched
SELECT claim_id, patient_id, claim_amount, claim_date, claim_status, state, age_group,
    related_procedures, claim_complexity
FROM claims_enriched
