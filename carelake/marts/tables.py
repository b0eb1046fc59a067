"""Paths, schemas and partitioning of the nine published output tables."""

from carelake.sources.feeds import CLAIMS, PATIENTS, PROCEDURES
from carelake.storage.lake import Table

PATIENTS_CLEAN = Table(
    "patients_clean",
    "processed-data/patients",
    PATIENTS.fields | {"data_quality_score": "double", "processed_date": "date"},
)
CLAIMS_CLEAN = Table(
    "claims_clean",
    "processed-data/claims",
    CLAIMS.fields | {"days_since_claim": "int"},
    partition_by=("claim_status",),
    free_text="claim_status",
)
PROCEDURES_CLEAN = Table(
    "procedures_clean", "processed-data/procedures", PROCEDURES.fields
)

PATIENT_SUMMARY = Table(
    "patient_summary",
    "analytics/patient-summary",
    {
        **PATIENTS_CLEAN.columns,
        "total_claims": "bigint",
        "total_claim_amount": "double",
        "avg_claim_amount": "double",
        "last_claim_date": "date",
        "first_claim_date": "date",
        "total_procedures": "bigint",
        "procedure_codes": "array<string>",
        "last_procedure_date": "date",
        "patient_risk_score": "string",
        "patient_lifetime_value": "double",
    },
    partition_by=("patient_risk_score",),
)
CLAIMS_ENRICHED = Table(
    "claims_enriched",
    "analytics/claims-enriched",
    {
        **CLAIMS_CLEAN.columns,
        "age": "int",
        "gender": "string",
        "city": "string",
        "state": "string",
        "related_procedures": "bigint",
        "age_group": "string",
        "claim_complexity": "double",
    },
    partition_by=("age_group", "state"),
    many_partitions=True,
    free_text="state",
)
PROCEDURE_ANALYTICS = Table(
    "procedure_analytics",
    "analytics/procedure-analytics",
    {
        **PROCEDURES_CLEAN.columns,
        "age": "int",
        "gender": "string",
        "avg_patient_claim": "double",
        "procedure_month": "string",
        "procedure_year": "int",
    },
    partition_by=("procedure_year",),
)

MONTHLY_PERFORMANCE = Table(
    "monthly_performance",
    "metrics/monthly-performance",
    {
        "month": "string",
        "total_claims": "bigint",
        "total_revenue": "double",
        "avg_claim_amount": "double",
        "unique_patients": "bigint",
        "approved_claims": "bigint",
        "denied_claims": "bigint",
        "approval_rate": "double",
        "revenue_per_patient": "double",
    },
)
STATE_ANALYSIS = Table(
    "state_analysis",
    "metrics/state-analysis",
    {
        "state": "string",
        "patient_count": "bigint",
        "avg_claim_per_patient": "double",
        "avg_age": "double",
        "total_state_value": "double",
        "state_rank": "int",
    },
)
RISK_ANALYSIS = Table(
    "risk_analysis",
    "metrics/risk-analysis",
    {
        "patient_risk_score": "string",
        "patient_count": "bigint",
        "avg_claims": "double",
        "avg_procedures": "double",
        "total_value": "double",
    },
)

# Topologically sorted: each output comes after its dependencies.
OUTPUTS = (
    PATIENTS_CLEAN,
    CLAIMS_CLEAN,
    PROCEDURES_CLEAN,
    PATIENT_SUMMARY,
    CLAIMS_ENRICHED,
    PROCEDURE_ANALYTICS,
    MONTHLY_PERFORMANCE,
    STATE_ANALYSIS,
    RISK_ANALYSIS,
)
