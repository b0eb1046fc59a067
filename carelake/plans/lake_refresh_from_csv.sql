-- uses: ingest_patients_csv AS patients, ingest_claims_csv AS insurance_claims
-- uses: ingest_procedures_csv AS medical_procedures
-- uses: ingest_problem_list_csv AS problematic_patients, output_totals
SELECT output_name, row_count, control_total FROM output_totals
