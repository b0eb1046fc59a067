"""Procedure utilization reports: monthly trends, demographics, name variants and repeat rates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    lead,
    lit,
    nullif,
    struct,
    try_divide,
    when,
)

from carelake.functions.bands import age_group
from carelake.functions.dates import month_label, month_index, month_start
from carelake.functions.text import title_case
from carelake.marts.rollups import aggregate_procedure_metrics, sums
from carelake.operators.ranking import top_n_per_group
from carelake.quality.cleaning import read_clean
from carelake.quality.rules import has_valid_fields
from carelake.sources.feeds import PROCEDURES, read_feeds


def compute_monthly_utilization(
    patients: DataFrame, procedures: DataFrame
) -> DataFrame:
    """Compute monthly volume, distinct patients and change from the prior calendar month per code."""
    group_columns = ["procedure_code", month_start("procedure_date").alias("start")]
    monthly_volume = _aggregate_volume(
        aggregate_procedure_metrics(patients, procedures, by_procedure=group_columns),
        "start",
    )
    previous_month_window = (
        Window.partitionBy("procedure_code")
        .orderBy(month_index("start"))
        .rangeBetween(-1, -1)
    )
    previous_volume = coalesce(
        F.sum("total_procedures").over(previous_month_window), lit(0)
    )
    volume_change = when(
        col("start").isNotNull(), col("total_procedures") - previous_volume
    )
    return monthly_volume.select(
        "procedure_code",
        month_label("start").alias("procedure_month"),
        "total_procedures",
        "unique_patients",
        _share_of_group("start").alias("month_share"),
        volume_change.alias("change_from_previous"),
    )


def get_top_codes(
    patients: DataFrame, procedures: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` most frequent codes per age group and gender, with their volume share."""
    group_columns = ["age_group", "gender"]
    patient_metrics = aggregate_procedure_metrics(
        patients, procedures, [age_group(), "gender"], ["procedure_code"]
    )
    code_volume = _aggregate_volume(patient_metrics, *group_columns).withColumn(
        "group_share", _share_of_group(*group_columns)
    )
    order_by = [desc("total_procedures"), col("procedure_code")]
    return top_n_per_group(
        code_volume, group_columns, order_by, top_n, "code_rank"
    ).select(
        *group_columns,
        "code_rank",
        "procedure_code",
        "total_procedures",
        "unique_patients",
        "group_share",
    )


def _aggregate_volume(patient_metrics: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate volume and distinct patients. Expects one input row per patient, code and group."""
    return patient_metrics.groupBy("procedure_code", *group_columns).agg(
        *sums("total_procedures"), count("*").alias("unique_patients")
    )


def _share_of_group(*group_columns: str) -> Column:
    return col("total_procedures") / F.sum("total_procedures").over(
        Window.partitionBy(*group_columns)
    )


def get_most_common_names(procedures: DataFrame) -> DataFrame:
    """Return each code's most frequent normalized name, its share and the number of name variants.

    Expects valid procedures, either raw or cleaned. Names are pre-aggregated so normalization
    runs once per spelling rather than once per row.
    """
    normalized_name = nullif(title_case("procedure_name"), lit("")).alias("name")
    name_counts = (
        procedures.groupBy("procedure_code", "procedure_name")
        .agg(count("*").alias("uses"))
        .groupBy("procedure_code", normalized_name)
        .agg(*sums("uses"))
    )
    most_common = F.min(
        when(col("name").isNotNull(), struct(-col("uses"), "name", "uses"))
    )
    return name_counts.groupBy("procedure_code").agg(
        most_common["name"].alias("procedure_name"),
        F.sum("uses").alias("total_procedures"),
        count("name").alias("name_variants"),
        (coalesce(most_common["uses"], lit(0)) / F.sum("uses")).alias("name_share"),
    )


def compute_repeat_rates(procedures: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Compute how often each code is repeated for the same patient 1 to `max_gap_days` days later."""
    services = (
        procedures.filter("procedure_date IS NOT NULL")
        .select("patient_id", "procedure_code", "procedure_date")
        .distinct()
    )
    patient_code_window = Window.partitionBy("patient_id", "procedure_code").orderBy(
        "procedure_date"
    )
    gap_days = datediff(
        lead("procedure_date").over(patient_code_window), "procedure_date"
    )
    patient_metrics = (
        services.withColumn("short_gap", when(gap_days <= max_gap_days, gap_days))
        .groupBy("patient_id", "procedure_code")
        .agg(
            count("*").alias("services"),
            count("short_gap").alias("repeated_services"),
            F.sum("short_gap").alias("gap_days"),
        )
    )
    repeat_count = F.sum("repeated_services")
    return patient_metrics.groupBy("procedure_code").agg(
        *sums("services", "repeated_services"),
        (100 * repeat_count / F.sum("services")).alias("repeat_rate"),
        count("gap_days").alias("repeat_patients"),
        try_divide(F.sum("gap_days"), repeat_count).alias("avg_gap_days"),
    )


def procedure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly volume and distinct patients for each procedure code."""
    clean = read_clean(spark, data_dir)
    return compute_monthly_utilization(clean.patients, clean.procedures)


def top_procedures_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent procedures for each age group and gender."""
    clean = read_clean(spark, data_dir)
    return get_top_codes(clean.patients, clean.procedures)


def procedure_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a code dictionary from the feed and report how consistently each name is used."""
    return get_most_common_names(
        read_feeds(spark, data_dir).procedures.filter(has_valid_fields(PROCEDURES))
    )


def repeat_procedure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a procedure is repeated on the same patient within 30 days."""
    return compute_repeat_rates(read_clean(spark, data_dir).procedures)
