"""Jobs that publish a single output. Each overwrites its table and returns the stored rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.marts import tables
from carelake.marts.outputs import build_output
from carelake.operators.joins import shared_probes
from carelake.quality.cleaning import read_clean
from carelake.settings import RUN_DATE
from carelake.storage.lake import Lake, Table
from carelake.storage.scratch import scratch_scope


def _publish(
    table: Table,
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    with scratch_scope(), shared_probes():
        df = build_output(table, read_clean(spark, data_dir, run_date), stored={})
        return Lake(spark, target).publish(table, df)


def patients_clean(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish the valid patients not on the exclusion list, with standardised names."""
    return _publish(tables.PATIENTS_CLEAN, spark, data_dir, target, run_date)


def claims_clean(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish the valid claims, partitioned by their standardised status."""
    return _publish(tables.CLAIMS_CLEAN, spark, data_dir, target, run_date)


def procedures_clean(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the valid procedures with standardised names."""
    return _publish(tables.PROCEDURES_CLEAN, spark, data_dir, target)


def patient_summary(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish each patient's totals and lifetime value, partitioned by risk band."""
    return _publish(tables.PATIENT_SUMMARY, spark, data_dir, target, run_date)


def claims_enriched(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish the claims with demographics and complexity, partitioned by age group and state."""
    return _publish(tables.CLAIMS_ENRICHED, spark, data_dir, target, run_date)


def procedure_analytics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the procedures with their patient's profile, partitioned by year."""
    return _publish(tables.PROCEDURE_ANALYTICS, spark, data_dir, target)


def monthly_performance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish claim volume, revenue, distinct patients and approval rate per month."""
    return _publish(tables.MONTHLY_PERFORMANCE, spark, data_dir, target)


def state_analysis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish per-state metrics, ranked by total patient lifetime value."""
    return _publish(tables.STATE_ANALYSIS, spark, data_dir, target)


def risk_analysis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the patient count, average utilization and total lifetime value per risk band."""
    return _publish(tables.RISK_ANALYSIS, spark, data_dir, target)
