"""Checks across rows and feeds: duplicate ids, referential integrity and revenue reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from carelake.functions.dates import month_label, month_start
from carelake.functions.money import total
from carelake.functions.text import trim_upper
from carelake.marts.rollups import (
    count_patient_rows,
    patient_ids,
    sums,
    aggregate_patient_totals,
)
from carelake.operators.frames import union_all
from carelake.quality.cleaning import CleanTables
from carelake.quality.rules import RULES, has_valid_fields, get_excluded_ids
from carelake.sources.feeds import CLAIMS, PATIENTS, Feed, Feeds, read_feeds


def find_duplicate_ids(df: DataFrame, feed: Feed) -> DataFrame:
    """Find ids that occur on multiple raw rows. `versions` is 1 for exact duplicates."""
    versions = (
        df.filter(col(feed.id_column).isNotNull())
        .groupBy(*feed.fields)
        .agg(
            count("*").alias("copies"),
            F.min("delivery_date").alias("first_delivery"),
            F.max("delivery_date").alias("last_delivery"),
        )
    )
    return (
        versions.groupBy(
            lit(feed.name).alias("feed"), col(feed.id_column).alias("record_id")
        )
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("versions"),
            F.min("first_delivery").alias("first_delivery"),
            F.max("last_delivery").alias("last_delivery"),
        )
        .filter("row_count > 1")
    )


def find_orphan_ids(feeds: Feeds) -> DataFrame:
    """Find ids with activity but no clean patient row, labelled LISTED, REJECTED or UNKNOWN.

    If an unknown id matches a clean id after trimming and upper-casing, the clean id is returned
    as `likely_patient_id`.
    """
    clean = CleanTables(feeds)
    valid_row_counts = feeds.patients.groupBy("patient_id").agg(
        count_if(has_valid_fields(PATIENTS)).alias("valid_rows")
    )
    excluded_ids = get_excluded_ids(feeds.problem_list).withColumn(
        "is_listed", lit(True)
    )
    reason = (
        when(col("is_listed"), "LISTED")
        .when(col("valid_rows") == 0, "REJECTED")
        .when(col("valid_rows").isNull(), "UNKNOWN")
    )
    normalized_ids = clean.patients.groupBy(
        trim_upper("patient_id").alias("spelling")
    ).agg(F.min("patient_id").alias("clean_id"))
    return (
        aggregate_patient_totals(clean.claims, clean.procedures)
        .join(valid_row_counts, "patient_id", "left")
        .join(excluded_ids, "patient_id", "left")
        .withColumns({"reason": reason, "spelling": trim_upper("patient_id")})
        .filter("reason IS NOT NULL")
        .join(normalized_ids, "spelling", "left")
        .selectExpr(
            "patient_id",
            "reason",
            "total_claims",
            "total_claim_amount AS total_amount",
            "total_procedures",
            "IF(reason = 'UNKNOWN', clean_id, NULL) AS likely_patient_id",
        )
    )


def exclusion_impact(feeds: Feeds) -> DataFrame:
    """Aggregate excluded patients and their withheld claims and procedures by issue type."""
    clean = CleanTables(feeds)
    entry_counts = feeds.problem_list.groupBy("issue_type", "patient_id").agg(
        count("*").alias("entries")
    )
    known_ids = patient_ids(feeds.patients).withColumn("is_known", lit(True))
    return (
        entry_counts.join(known_ids, "patient_id", "left")
        .join(
            aggregate_patient_totals(clean.claims, clean.procedures),
            "patient_id",
            "left",
        )
        .groupBy("issue_type")
        .agg(
            *sums("entries"),
            count("patient_id").alias("listed_ids"),
            count("is_known").alias("known_ids"),
            total("total_claims").alias("withheld_claims"),
            total("total_claim_amount").alias("withheld_amount"),
            total("total_procedures").alias("withheld_procedures"),
        )
    )


def reconcile_claims(feeds: Feeds) -> DataFrame:
    """Reconcile raw claims with reported claims by month.

    Reported rows = raw - rejected - unmatched + extra. Unmatched rows have no clean patient,
    and extra rows come from join fan-out on duplicate patients.
    """
    valid_amount = when(has_valid_fields(CLAIMS), col("claim_amount"))
    patient_months = feeds.claims.groupBy(
        "patient_id", month_start("claim_date").alias("month")
    ).agg(
        count("*").alias("raw_rows"),
        count(valid_amount).alias("clean_rows"),
        F.sum(valid_amount).alias("clean_amount"),
    )
    row_count = col("clean_rows")
    amount = col("clean_amount")
    # How many times a clean claim counts in each metric; `copies` is null for unmatched claims.
    weights = {
        "unmatched": isnull("copies").cast("int"),
        "extra": col("copies") - 1,
        "reported": col("copies"),
    }
    return (
        patient_months.join(
            count_patient_rows(CleanTables(feeds).patients), "patient_id", "left"
        )
        .groupBy("month")
        .agg(
            *sums("raw_rows"),
            total(col("raw_rows") - row_count).alias("rejected_rows"),
            *(
                total(row_count * weight).alias(f"{kind}_rows")
                for kind, weight in weights.items()
            ),
            *sums("clean_amount"),
            *(
                total(amount * weight).alias(f"{kind}_amount")
                for kind, weight in weights.items()
            ),
        )
        .withColumn("month", month_label("month"))
    )


def repeated_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that violate uniqueness, distinguishing exact duplicates from conflicting rows."""
    feeds = read_feeds(spark, data_dir)
    return union_all(find_duplicate_ids(feeds[feed], feed) for feed in RULES)


def orphan_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the patient ids whose claims and procedures are dropped from analytics, and why."""
    return find_orphan_ids(read_feeds(spark, data_dir))


def exclusion_impact_by_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the patients and activity excluded from analytics for each issue type."""
    return exclusion_impact(read_feeds(spark, data_dir))


def claims_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's difference between the raw claims and the reported revenue."""
    return reconcile_claims(read_feeds(spark, data_dir))
