"""Maintain the current version of each claim as decisions and corrections arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, struct, unix_date

from carelake.functions.dates import month_start
from carelake.functions.ordering import nulls_last
from carelake.quality.cleaning import clean_claims
from carelake.settings import CUTOFF
from carelake.sources.feeds import CLAIMS, Feeds, read_feeds
from carelake.storage.lake import Lake, Table
from carelake.storage.merge import merge_rows

VERSION_FIELDS = CLAIMS.stored_fields | {"first_delivery": "date"}

# Claims are updated soon after their first delivery, so a daily merge touches few month partitions.
CURRENT_CLAIMS = Table(
    "current_claims",
    "processed-data/current-claims",
    VERSION_FIELDS | {"first_month": "date"},
    partition_by=("claim_status", "first_month"),
    many_partitions=True,
    free_text="claim_status",
)

# Ties on delivery date are broken by these columns, in ascending order.
TIE_BREAKERS = ("claim_status", "claim_amount", "claim_date", "patient_id")


def get_latest_claims(raw_claims: DataFrame) -> DataFrame:
    """Return the most recently delivered clean row for each claim id."""
    return _deduplicate_versions(_versions(raw_claims))


def load_claims(lake: Lake, feeds: Feeds) -> None:
    """Overwrite the table with the latest version of every claim in `feeds`."""
    lake.write(CURRENT_CLAIMS, get_latest_claims(feeds.claims))


def merge_claims(lake: Lake, feeds: Feeds, after: date) -> None:
    """Upsert the claims delivered later than `after`, keyed on claim id.

    The merge is idempotent: the version selected for a claim does not depend on row order or
    duplicates, so replaying a delivery has no effect.
    """
    updates = _versions(feeds.delivered_after(after).claims)
    merge_rows(
        lake,
        CURRENT_CLAIMS,
        updates.select("claim_id").distinct(),
        lambda existing: _deduplicate_versions(
            existing.select(*VERSION_FIELDS).union(updates)
        ),
    )


def _versions(claims: DataFrame) -> DataFrame:
    columns = {
        "claim_status": nullif("claim_status", lit("")),
        "first_delivery": col("delivery_date"),
    }
    return clean_claims(claims).withColumns(columns).select(*VERSION_FIELDS)


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Keep the latest version of each claim.

    Uses an aggregate instead of a window so that skewed keys, such as placeholder ids, are
    reduced map-side.
    """
    latest_first = -unix_date("delivery_date")
    latest_version = F.min(
        struct(latest_first, *nulls_last(*TIE_BREAKERS), "delivery_date")
    )
    return (
        versions.groupBy("claim_id")
        .agg(
            latest_version.alias("winner"),
            F.min("first_delivery").alias("first_delivery"),
        )
        .select("claim_id", "winner.*", "first_delivery")
        .withColumn("first_month", month_start("first_delivery"))
    )


def claims_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Load the claims up to the cutoff, upsert the later ones and return one row per claim."""
    lake = Lake(spark, target)
    feeds = read_feeds(spark, data_dir)
    load_claims(lake, feeds.delivered_through(cutoff))
    merge_claims(lake, feeds, cutoff)
    return lake.read(CURRENT_CLAIMS).select(*VERSION_FIELDS)
