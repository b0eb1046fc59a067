"""Build each of the nine outputs from the clean tables and upstream outputs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from carelake.marts import enrichment, metrics, tables
from carelake.marts.rollups import with_activity_totals, with_risk_and_lifetime_value
from carelake.quality.cleaning import CleanTables
from carelake.storage.lake import Table

# Stored upstream tables for each output; reading them is cheaper than recomputing from the feeds.
# Clean claims are excluded: once stored, an empty status is indistinguishable from a null one.
OUTPUT_DEPENDENCIES = {
    tables.PATIENT_SUMMARY: (tables.PATIENTS_CLEAN, tables.PROCEDURES_CLEAN),
    tables.CLAIMS_ENRICHED: (tables.PATIENTS_CLEAN, tables.PROCEDURES_CLEAN),
    tables.MONTHLY_PERFORMANCE: (tables.PATIENTS_CLEAN,),
    tables.PROCEDURE_ANALYTICS: (tables.PROCEDURES_CLEAN, tables.PATIENT_SUMMARY),
    tables.STATE_ANALYSIS: (tables.PATIENT_SUMMARY,),
    tables.RISK_ANALYSIS: (tables.PATIENT_SUMMARY,),
}
UPSTREAM_TABLES = {
    source for sources in OUTPUT_DEPENDENCIES.values() for source in sources
}


def build_output(
    table: Table, clean: CleanTables, stored: Mapping[Table, DataFrame]
) -> DataFrame:
    """Build the DataFrame for `table`. `stored` holds outputs already written from `clean`."""

    def get_patients() -> DataFrame:
        is_stored = tables.PATIENTS_CLEAN in stored
        return stored[tables.PATIENTS_CLEAN] if is_stored else clean.patients

    def get_procedures() -> DataFrame:
        is_stored = tables.PROCEDURES_CLEAN in stored
        return stored[tables.PROCEDURES_CLEAN] if is_stored else clean.procedures

    def get_patient_summary() -> DataFrame:
        if tables.PATIENT_SUMMARY in stored:
            return stored[tables.PATIENT_SUMMARY]
        return with_risk_and_lifetime_value(
            with_activity_totals(get_patients(), clean.claims, get_procedures())
        )

    def get_profiles() -> DataFrame:
        if tables.PATIENT_SUMMARY in stored:
            return enrichment.get_profiles_from_summary(stored[tables.PATIENT_SUMMARY])
        return enrichment.build_patient_profiles(get_patients(), clean.claims)

    match table:
        case tables.PATIENTS_CLEAN:
            return clean.patients
        case tables.CLAIMS_CLEAN:
            return clean.claims
        case tables.PROCEDURES_CLEAN:
            return clean.procedures
        case tables.PATIENT_SUMMARY:
            return enrichment.summarize_patients(
                get_patients(), clean.claims, get_procedures()
            )
        case tables.CLAIMS_ENRICHED:
            same_day_counts = enrichment.count_same_day_procedures(get_procedures())
            return enrichment.enrich_claims(
                get_patients(), clean.claims, same_day_counts
            )
        case tables.PROCEDURE_ANALYTICS:
            return enrichment.enrich_procedures(get_procedures(), get_profiles())
        case tables.MONTHLY_PERFORMANCE:
            return metrics.compute_monthly_metrics(get_patients(), clean.claims)
        case tables.STATE_ANALYSIS:
            return metrics.compute_state_metrics(get_patient_summary())
        case tables.RISK_ANALYSIS:
            return metrics.compute_risk_metrics(get_patient_summary())
    raise ValueError(f"{table.name} is not one of the published outputs.")
