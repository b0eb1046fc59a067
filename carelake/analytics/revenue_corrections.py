"""Corrections for three known biases in published revenue.

Published revenue double-counts claims when the claim or its patient record is redelivered,
attributes a relocated patient's claims to every state they lived in, and omits late-arriving claims.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    product,
    try_divide,
    when,
    year,
    zeroifnull,
)

from carelake.functions.dates import month_label, month_index, month_start
from carelake.functions.money import total
from carelake.marts.rollups import aggregate_claim_metrics, filter_known_patients, sums
from carelake.operators.frames import union_all
from carelake.operators.joins import asof_join
from carelake.plans.address_history import (
    build_address_versions,
    extract_address_observations,
)
from carelake.plans.current_claims import get_latest_claims
from carelake.quality.cleaning import CleanTables, read_clean
from carelake.settings import CUTOFF
from carelake.sources.feeds import read_feeds
from carelake.storage.scratch import materialize

# A lag gets full weight only if the months that have reached it total at least this fraction
# of a typical month's amount.
MIN_COMPLETION_FACTOR = 0.1


def net_revenue(
    patients: DataFrame, claims: DataFrame, latest_claims: DataFrame
) -> DataFrame:
    """Compare published monthly revenue with net revenue from the deduplicated `latest_claims`."""
    month = month_start("claim_date").alias("month")
    published_totals = aggregate_claim_metrics(
        patients, claims, by_claim=[month]
    ).selectExpr(
        "month",
        "total_claims AS published_claims",
        "total_revenue AS published_revenue",
    )
    net_totals = latest_claims.groupBy("patient_id", month).agg(
        count("*").alias("net_claims"),
        F.sum("claim_amount").alias("net_revenue"),
        expr("sum(IF(claim_status = 'APPROVED', claim_amount, 0))").alias(
            "approved_revenue"
        ),
    )
    metric_columns = [
        *published_totals.drop("month").columns,
        *net_totals.drop("patient_id", "month").columns,
    ]
    return (
        union_all([published_totals, filter_known_patients(net_totals, patients)])
        .groupBy("month")
        .agg(*sums(*metric_columns))
        .withColumn("month", month_label("month"))
    )


def compute_revenue_by_residence(addresses: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate dated claims by year and the patient's state of residence as of the claim date.

    A patient's first address is backdated to cover claims from before it was delivered.
    """
    daily_totals = (
        claims.filter("claim_date IS NOT NULL")
        .groupBy("patient_id", "claim_date")
        .agg(
            count("*").alias("total_claims"),
            F.sum("claim_amount").alias("total_revenue"),
        )
    )
    residence_periods = addresses.selectExpr(
        "patient_id",
        "state",
        "is_current",
        f"IF(version_no = 1, DATE '{date.min}', valid_from) AS since",
    )
    former_address_claims = when(~col("is_current"), col("total_claims"))
    return (
        asof_join(
            daily_totals,
            residence_periods,
            "patient_id",
            "claim_date",
            "since",
            split_hot_keys=False,
        )
        .filter("since IS NOT NULL")
        .groupBy("state", year("claim_date").alias("claim_year"))
        .agg(
            *sums("total_claims", "total_revenue"),
            total(former_address_claims).alias("claims_at_former_address"),
        )
    )


def estimate_outstanding_amounts(claims: DataFrame, cutoff_month: date) -> DataFrame:
    """Estimate incurred but not reported (IBNR) amounts per service month as of `cutoff_month`.

    Uses the chain-ladder method: completion factors derived from earlier months are applied to
    recent months at the same development age. Months before the first delivery have incomplete
    history, so they are reported but excluded from the factors. A month with no reported amount
    is assumed to reach the average ultimate amount. `arrived_later` is the amount delivered
    after `cutoff_month`; it is included for backtesting only and does not affect the estimate.
    """
    incurred_month = month_index("claim_date")
    triangle = materialize(
        claims.withColumn("age", month_index(lit(cutoff_month)) - incurred_month)
        .filter("age >= 0")
        .groupBy(
            "age",
            greatest(month_index("delivery_date") - incurred_month, lit(0)).alias(
                "lag"
            ),
        )
        .agg(F.sum("claim_amount").alias("amount")),
        "triangle",
    )
    reported_triangle = triangle.filter("lag <= age")
    num_observed_months = (
        reported_triangle.agg(F.max(col("age") - col("lag") + 1)).first()[0] or 0
    )
    month_spine = claims.sparkSession.range(num_observed_months).selectExpr(
        "int(id) age", "0 lag", "0D amount"
    )
    observed_triangle = reported_triangle.filter(
        col("age") < num_observed_months
    ).union(month_spine)
    monthly_totals = (
        triangle.union(month_spine)
        .groupBy("age")
        .agg(
            expr("sum(IF(lag <= age, amount, 0))").alias("arrived_amount"),
            expr("sum(IF(lag > age, amount, 0))").alias("arrived_later"),
        )
        .join(_compute_completion_factors(observed_triangle), "age", "left")
        .fillna(1.0, ["completion"])
    )
    reported_amount = col("arrived_amount")
    completion_factor = col("completion")
    is_estimable = (reported_amount > 0) & (completion_factor > 0)
    global_window = Window.partitionBy()
    estimable_totals = (
        F.sum(when(is_estimable & (col("age") < num_observed_months), metric)).over(
            global_window
        )
        for metric in (reported_amount, completion_factor)
    )
    avg_ultimate_amount = zeroifnull(try_divide(*estimable_totals))
    ultimate_amount = when(is_estimable, reported_amount / completion_factor).otherwise(
        avg_ultimate_amount
    )
    return monthly_totals.select(
        month_label(add_months(lit(cutoff_month), -col("age"))).alias("month"),
        reported_amount,
        completion_factor,
        (ultimate_amount * (1 - completion_factor)).alias("outstanding_amount"),
        "arrived_later",
    )


def _compute_completion_factors(triangle: DataFrame) -> DataFrame:
    """Compute the fraction of the ultimate amount reported by each development age, in months."""
    monthly_totals = triangle.groupBy("age").agg(F.sum("amount").alias("amount"))
    typical_amount = monthly_totals.agg(
        expr("try_divide(sum(amount * amount), sum(amount))")
    ).scalar()
    development_periods = (
        triangle.selectExpr("explode(sequence(lag, age)) AS age", "lag", "amount")
        .groupBy("age")
        .agg(
            expr("sum(IF(lag = age, amount, 0)) AS new"),
            F.sum("amount").alias("reached"),
        )
    )
    completion_ratio = 1 - try_divide(
        "new", greatest("reached", MIN_COMPLETION_FACTOR * typical_amount)
    )
    later_periods_window = Window.orderBy(desc("age")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    completion_factor = coalesce(
        product("known_before").over(later_periods_window), lit(1.0)
    )
    development_periods = development_periods.withColumn(
        "known_before", completion_ratio
    )
    return development_periods.select("age", completion_factor.alias("completion"))


def net_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much redelivered claims and duplicate patient records inflate monthly revenue."""
    feeds = read_feeds(spark, data_dir)
    clean = CleanTables(feeds)
    return net_revenue(clean.patients, clean.claims, get_latest_claims(feeds.claims))


def revenue_by_state_of_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each deduplicated claim to the patient's state of residence on the claim date."""
    feeds = read_feeds(spark, data_dir)
    addresses = build_address_versions(
        extract_address_observations(feeds.patients, feeds.problem_list)
    )
    return compute_revenue_by_residence(addresses, get_latest_claims(feeds.claims))


def outstanding_claims_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Estimate the claim amounts not yet delivered as of the end of the cutoff month."""
    return estimate_outstanding_amounts(read_clean(spark, data_dir).claims, cutoff)
