"""Quality scores, quarantine of rejected rows and rule failure reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from carelake.operators.frames import union_all
from carelake.quality.cleaning import MAX_QUALITY_SCORE
from carelake.quality.rules import (
    RULES,
    prepare_validation_rows,
    failed_rules,
    fails_rule,
    failure_count,
)
from carelake.sources.feeds import PATIENTS, Feed, Feeds, read_feeds
from carelake.storage.lake import Lake, Table

REJECTED_ROWS = {
    feed: Table(
        f"rejected_{feed.name}",
        f"quarantine/rejected-rows/feed={feed.name}",
        feed.stored_fields | {"failed_rules": "array<string>"},
    )
    for feed in RULES
}


def score_rows(feeds: Feeds, feed: Feed) -> DataFrame:
    """Score a feed's raw rows by the number and fraction of validation rules they pass."""
    rule_count = len(RULES[feed])
    passed_count = rule_count - failure_count(feed)
    return prepare_validation_rows(feeds, feed).withColumns(
        {
            "rules_passed": passed_count,
            "data_quality_score": MAX_QUALITY_SCORE * passed_count / rule_count,
            "accepted": passed_count == rule_count,
        }
    )


def rejected_rows(feeds: Feeds, feed: Feed) -> DataFrame:
    """Return a feed's raw rows that fail validation, with a `failed_rules` column."""
    rejected = prepare_validation_rows(feeds, feed).filter(failure_count(feed) > 0)
    return rejected.withColumn("failed_rules", failed_rules(feed))


def count_rule_failures(feeds: Feeds, feed: Feed) -> DataFrame:
    """Count a feed's failures per rule in a single pass that shuffles only partial counts."""
    is_sole_failure = failure_count(feed) == 1
    rule_metrics = (
        struct(
            lit(rule).alias("rule_name"),
            count("*").alias("rows_checked"),
            count_if(fails_rule(feed, rule)).alias("rows_failed"),
            count_if(fails_rule(feed, rule) & is_sole_failure).alias("sole_failures"),
        )
        for rule in RULES[feed]
    )
    return (
        prepare_validation_rows(feeds, feed)
        .agg(array(*rule_metrics).alias("rules"))
        .select(lit(feed.name).alias("feed"), inline("rules"))
        .withColumn("failure_rate", 100 * try_divide("rows_failed", "rows_checked"))
    )


def patient_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every raw patient record from 0 to 100 by the rules that it passes."""
    return score_rows(read_feeds(spark, data_dir), PATIENTS).select(
        "patient_id",
        "first_name",
        "last_name",
        "age",
        "delivery_date",
        "rules_passed",
        "data_quality_score",
        "accepted",
    )


def rejected_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the full rejected rows by feed, and return their keys and failed rules."""
    lake = Lake(spark, target)
    feeds = read_feeds(spark, data_dir)
    lake.write_all(
        {table: rejected_rows(feeds, feed) for feed, table in REJECTED_ROWS.items()}
    )
    return union_all(
        lake.read(table).select(
            lit(feed.name).alias("feed"),
            col(feed.id_column).alias("record_id"),
            "patient_id",
            "delivery_date",
            "failed_rules",
        )
        for feed, table in REJECTED_ROWS.items()
    )


def rule_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each rule, and those that fail only that rule."""
    feeds = read_feeds(spark, data_dir)
    return union_all(count_rule_failures(feeds, feed) for feed in RULES)
