"""Per-patient aggregations shared by the datasets and reports.

Claims and procedures are aggregated before the join to patients. Map-side partial aggregation
limits skew: even a patient with a third of all claims shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from carelake.functions.bands import risk_band
from carelake.functions.money import lifetime_value, total
from carelake.operators.frames import union_all
from carelake.operators.joins import lookup_join

Dimensions = Sequence[Column | str]

ACTIVITY_TOTALS = ("total_claims", "total_claim_amount", "total_procedures")
CLAIM_METRICS = ("total_claims", "total_revenue", "approved_claims", "denied_claims")


def patient_ids(patients: DataFrame) -> DataFrame:
    return patients.select("patient_id").distinct()


def filter_known_patients(rollup: DataFrame, patients: DataFrame) -> DataFrame:
    """Filter a per-patient aggregate to ids in `patients`, without duplicating rows."""
    return rollup.join(patient_ids(patients), "patient_id", "left_semi")


def count_patient_rows(patients: DataFrame, group_cols: Dimensions = ()) -> DataFrame:
    """Count rows per patient id and `group_cols`, as `copies`."""
    return patients.groupBy("patient_id", *group_cols).agg(count("*").alias("copies"))


def sums(*columns: str) -> list[Column]:
    """Return a sum expression for each column, keeping its name and defaulting to 0."""
    return [total(column).alias(column) for column in columns]


def build_activity_events(claims: DataFrame, procedures: DataFrame) -> DataFrame:
    """Union clean claims and procedures into one event table with `patient_id` and `day`.

    Only claims have a `claim_amount`, and only procedures have a `procedure_code`.
    """
    return union_all(
        [
            claims.selectExpr("patient_id", "claim_date AS day", "claim_amount"),
            procedures.selectExpr(
                "patient_id", "procedure_date AS day", "procedure_code"
            ),
        ]
    )


def activity_total_aggs() -> list[Column]:
    """Return the aggregate expressions for ACTIVITY_TOTALS over `build_activity_events` rows."""
    return [
        count("claim_amount").alias("total_claims"),
        total("claim_amount").alias("total_claim_amount"),
        count("procedure_code").alias("total_procedures"),
    ]


def aggregate_patient_totals(claims: DataFrame, procedures: DataFrame) -> DataFrame:
    """Compute ACTIVITY_TOTALS for every patient id that has a claim or a procedure."""
    return (
        build_activity_events(claims, procedures)
        .groupBy("patient_id")
        .agg(*activity_total_aggs())
    )


def with_activity_totals(
    patients: DataFrame, claims: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Add ACTIVITY_TOTALS to each patient row, defaulting to 0 for patients without activity."""
    totals = aggregate_patient_totals(claims, procedures)
    return lookup_join(patients, totals, ["patient_id"], "left").fillna(
        0, ACTIVITY_TOTALS
    )


def with_risk_and_lifetime_value(totals: DataFrame) -> DataFrame:
    """Add the risk band and lifetime value derived from each patient's totals."""
    return totals.withColumns(
        {
            "patient_risk_score": risk_band("total_claim_amount"),
            "patient_lifetime_value": lifetime_value(
                "total_claim_amount", "total_procedures"
            ),
        }
    )


def spend_by_patient(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each distinct patient id with its total claim amount as `spend` (0 without claims)."""
    spend = claims.groupBy("patient_id").agg(F.sum("claim_amount").alias("spend"))
    return patient_ids(patients).join(spend, "patient_id", "left").fillna(0, ["spend"])


def claim_metric_aggs() -> list[Column]:
    """Return the aggregate expressions for CLAIM_METRICS over clean claims."""
    status = col("claim_status")
    return [
        count("claim_amount").alias("total_claims"),
        F.sum("claim_amount").alias("total_revenue"),
        count_if(status == "APPROVED").alias("approved_claims"),
        count_if(status == "DENIED").alias("denied_claims"),
    ]


def aggregate_claim_metrics(
    patients: DataFrame,
    claims: DataFrame,
    by_patient: Dimensions = (),
    by_claim: Dimensions = (),
) -> DataFrame:
    """Compute CLAIM_METRICS for the enriched claims by patient id and the given dimensions.

    A claim is counted once per matching patient row. Multiplying a patient's totals by that
    row count gives the same result without the join fan-out.
    """
    metrics = claims.groupBy("patient_id", *by_claim).agg(*claim_metric_aggs())
    return weight_by_patient_rows(metrics, patients, CLAIM_METRICS, by_patient)


def aggregate_procedure_metrics(
    patients: DataFrame,
    procedures: DataFrame,
    by_patient: Dimensions = (),
    by_procedure: Dimensions = (),
) -> DataFrame:
    """Compute `total_procedures` for procedure analytics by patient id and the given dimensions."""
    metrics = procedures.groupBy("patient_id", *by_procedure).agg(
        count("*").alias("total_procedures")
    )
    return weight_by_patient_rows(metrics, patients, ["total_procedures"], by_patient)


def weight_by_patient_rows(
    metrics: DataFrame,
    patients: DataFrame,
    measures: Sequence[str],
    by_patient: Dimensions = (),
) -> DataFrame:
    """Multiply per-patient measures by the patient's row count, dropping unmatched ids."""
    joined = metrics.join(count_patient_rows(patients, by_patient), "patient_id")
    weighted = {measure: col(measure) * col("copies") for measure in measures}
    return joined.withColumns(weighted).drop("copies")
