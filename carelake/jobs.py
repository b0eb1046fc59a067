"""Registry of the jobs that run on a folder of feed tables, keyed by name.

Each job takes a SparkSession and the input folder and returns a DataFrame. Jobs that write tables
also accept a `target` folder, which defaults to scratch storage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from carelake.analytics import (
    billing,
    claim_amounts,
    claim_decisions,
    patient_journeys,
    patient_value,
    procedure_bundles,
    procedure_use,
    revenue,
    revenue_corrections,
)
from carelake.marts import publish, release
from carelake.models import (
    anomalies,
    code_suggestions,
    denials,
    forecast,
    future_spend,
    prices,
    segments,
)
from carelake.plans import (
    address_history,
    backfill,
    current_claims,
    incremental_summary,
    refresh,
    restatement,
    retraction,
    upkeep,
)
from carelake.quality import identity, integrity, monitoring, rejects
from carelake.sources import ingest, preflight
from carelake.streaming import claims, landing, matching, running_totals

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        refresh.lake_refresh_from_csv,
        refresh.lake_refresh_restart,
        refresh.lake_consistency_report,
        refresh.run_summary,
        refresh.catalog_register_outputs,
        upkeep.lake_compaction,
        publish.patients_clean,
        publish.claims_clean,
        publish.procedures_clean,
        publish.patient_summary,
        publish.claims_enriched,
        publish.procedure_analytics,
        publish.monthly_performance,
        publish.state_analysis,
        publish.risk_analysis,
        release.pseudonymised_claims_release,
        ingest.ingest_patients_csv,
        ingest.ingest_claims_csv,
        ingest.ingest_procedures_csv,
        ingest.ingest_problem_list_csv,
        ingest.landing_file_audit,
        preflight.landing_folder_preflight,
        ingest.csv_malformed_lines,
        rejects.patient_quality_scores,
        rejects.rejected_records,
        rejects.rule_failure_report,
        integrity.exclusion_impact_by_issue,
        integrity.repeated_id_audit,
        integrity.orphan_patient_ids,
        integrity.claims_reconciliation,
        monitoring.column_profile,
        monitoring.delivery_quality_trend,
        monitoring.approx_frequent_keys,
        identity.patient_identity_clusters,
        current_claims.claims_upsert,
        address_history.patient_address_history,
        incremental_summary.patient_summary_incremental,
        backfill.procedure_year_backfill,
        retraction.excluded_patient_retraction,
        restatement.monthly_restatement,
        restatement.risk_band_migration,
        landing.stream_csv_ingest,
        claims.stream_claims_enriched,
        claims.stream_claims_dedup,
        running_totals.stream_monthly_performance,
        running_totals.stream_patient_risk,
        running_totals.stream_procedure_volume,
        matching.stream_same_day_match,
        revenue.monthly_trend,
        revenue.seasonal_profile,
        revenue.claims_kpi_cube,
        revenue.approx_unique_patients,
        revenue.enriched_partition_report,
        revenue_corrections.net_monthly_revenue,
        revenue_corrections.revenue_by_state_of_residence,
        revenue_corrections.outstanding_claims_estimate,
        claim_amounts.claim_amount_outliers,
        claim_amounts.approx_claim_amount_quantiles,
        claim_amounts.claims_audit_sample,
        claim_decisions.pending_claims_aging,
        claim_decisions.claim_decision_times,
        billing.duplicate_billing_suspects,
        billing.procedure_cost_allocation,
        billing.unbilled_procedure_days,
        billing.claim_preceding_procedure,
        patient_value.city_analysis,
        patient_value.top_patients_by_state,
        patient_value.spend_concentration,
        patient_journeys.patient_risk_timeline,
        patient_journeys.care_episodes,
        patient_journeys.patient_cohort_value,
        procedure_use.procedure_trend,
        procedure_use.top_procedures_by_demographic,
        procedure_use.procedure_code_dictionary,
        procedure_use.repeat_procedure_rate,
        procedure_bundles.same_day_code_pairs,
        procedure_bundles.frequent_procedure_bundles,
        prices.procedure_price_fit,
        segments.patient_segments,
        denials.claim_denial_model,
        future_spend.next_year_risk_model,
        forecast.monthly_claims_forecast,
        code_suggestions.procedure_code_suggestion,
        anomalies.patient_anomaly_scores,
    )
}
