"""Row counts, control totals and consistency checks, computed from a lake's stored files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from carelake.functions.money import total
from carelake.marts import tables
from carelake.marts.rollups import (
    aggregate_claim_metrics,
    aggregate_procedure_metrics,
    sums,
)
from carelake.operators.frames import union_all
from carelake.sources.feeds import CLAIMS, PATIENTS, PROCEDURES, Feeds
from carelake.storage.lake import Lake

CLEAN_TABLES = {
    PATIENTS: tables.PATIENTS_CLEAN,
    CLAIMS: tables.CLAIMS_CLEAN,
    PROCEDURES: tables.PROCEDURES_CLEAN,
}

# The expression summed into each output's control total, for quickly comparing copies or runs.
CONTROL_VALUES = {
    tables.PATIENTS_CLEAN: "age",
    tables.CLAIMS_CLEAN: "claim_amount",
    tables.PROCEDURES_CLEAN: "length(procedure_name)",
    tables.PATIENT_SUMMARY: "patient_lifetime_value",
    tables.CLAIMS_ENRICHED: "claim_complexity",
    tables.PROCEDURE_ANALYTICS: "avg_patient_claim",
    tables.MONTHLY_PERFORMANCE: "total_revenue",
    tables.STATE_ANALYSIS: "total_state_value",
    tables.RISK_ANALYSIS: "total_value",
}

# Per output, the expression to sum for each measure that it shares with the patient summary.
SHARED_MEASURES = {
    tables.PATIENT_SUMMARY: {
        "patients": "1",
        "claims": "total_claims",
        "revenue": "total_claim_amount",
        "procedures": "total_procedures",
        "value": "patient_lifetime_value",
    },
    tables.PATIENTS_CLEAN: {"patients": "1"},
    tables.CLAIMS_CLEAN: {"claims": "total_claims", "revenue": "total_revenue"},
    tables.PROCEDURES_CLEAN: {"procedures": "total_procedures"},
    tables.CLAIMS_ENRICHED: {"claims": "1", "revenue": "claim_amount"},
    tables.PROCEDURE_ANALYTICS: {"procedures": "1"},
    tables.MONTHLY_PERFORMANCE: {"claims": "total_claims", "revenue": "total_revenue"},
    tables.STATE_ANALYSIS: {"patients": "patient_count", "value": "total_state_value"},
    tables.RISK_ANALYSIS: {"patients": "patient_count", "value": "total_value"},
}

# Monetary sums get a relative tolerance because summation order varies. Counts must match exactly.
MONEY_MEASURES = ["revenue", "value"]
MONEY_TOLERANCE = 1e-10


def count_feed_rows(lake: Lake, feeds: Feeds) -> DataFrame:
    """Count rows read, processed and rejected per feed. Parquet counts read only file footers."""
    counts = union_all(
        df.agg(lit(feed.name).alias("feed"), count("*").alias(name))
        for feed, table in CLEAN_TABLES.items()
        for name, df in (
            ("rows_read", feeds[feed]),
            ("rows_processed", lake.read(table)),
        )
    )
    return (
        counts.groupBy("feed")
        .agg(*sums("rows_read", "rows_processed"))
        .withColumn("rows_rejected", col("rows_read") - col("rows_processed"))
    )


def compute_control_totals(lake: Lake) -> DataFrame:
    """Return the row count and control total of each output, including empty outputs."""
    return union_all(
        lake.scan(table).agg(
            lit(table.name).alias("output_name"),
            count("*").alias("row_count"),
            total(F.expr(expr).cast("double")).alias("control_total"),
        )
        for table, expr in CONTROL_VALUES.items()
    )


def check_consistency(lake: Lake) -> DataFrame:
    """Reconcile each output's `total` for each shared measure against the patient summary.

    `agrees` is false for missing, stale, partially written or duplicated outputs. As in the
    summary, clean claims and procedures are counted once per matching clean patient row.
    """
    if not any(map(lake.has, tables.OUTPUTS)):
        raise ValueError(f"Nothing has been published in {lake.root}.")
    outputs = {
        table: lake.read(table) if lake.has(table) else lake.no_rows(table)
        for table in tables.OUTPUTS
    }
    patients = outputs[tables.PATIENTS_CLEAN]
    outputs[tables.CLAIMS_CLEAN] = aggregate_claim_metrics(
        patients, outputs[tables.CLAIMS_CLEAN]
    )
    outputs[tables.PROCEDURES_CLEAN] = aggregate_procedure_metrics(
        patients, outputs[tables.PROCEDURES_CLEAN]
    )
    totals = union_all(
        outputs[table]
        .agg(
            *(
                total(F.expr(expr)).cast("double").alias(name)
                for name, expr in measures.items()
            )
        )
        .withColumn("output_name", lit(table.name))
        .unpivot("output_name", list(measures), "measure", "total")
        for table, measures in SHARED_MEASURES.items()
    )
    summary_total = when(
        col("output_name") == tables.PATIENT_SUMMARY.name, col("total")
    )
    expected = F.max(summary_total).over(Window.partitionBy("measure"))
    tolerance = when(
        col("measure").isin(MONEY_MEASURES), MONEY_TOLERANCE * expected
    ).otherwise(0)
    return totals.withColumn("agrees", F.abs(col("total") - expected) <= tolerance)


def count_partition_rows(lake: Lake) -> DataFrame:
    """Count the rows in each non-empty partition, with partition values cast to strings."""
    partition_values = union_all(
        lake.scan(table).select(
            lit(table.name).alias("output_name"),
            *(
                col(column).cast("string").alias(f"partition_{level}")
                for level, column in enumerate(table.partition_by, start=1)
            ),
        )
        for table in tables.OUTPUTS
    )
    return partition_values.groupBy(*partition_values.columns).agg(
        count("*").alias("row_count")
    )
