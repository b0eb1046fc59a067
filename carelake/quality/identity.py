"""Entity resolution for people registered under multiple patient ids.

Two records match if last name, city and state are equal, ages differ by at most one year and
first names are within edit distance 1. To avoid pairwise comparison, records are grouped by
blocking keys that only matching names share, sorted, and linked to the preceding record.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)

from carelake.functions.text import trim_lower
from carelake.marts.rollups import patient_ids
from carelake.operators.components import connected_components
from carelake.operators.joins import lookup_join
from carelake.quality.rules import has_valid_fields
from carelake.sources.feeds import PATIENTS, read_feeds
from carelake.storage.scratch import materialize

HOUSEHOLD_COLUMNS = ["last_name", "city", "state"]
TEXT_IDENTITY_COLUMNS = ["first_name", *HOUSEHOLD_COLUMNS]
IDENTITY_COLUMNS = [*TEXT_IDENTITY_COLUMNS, "age"]
MAX_AGE_GAP = 1


def resolve_identities(patients: DataFrame) -> DataFrame:
    """Return each valid patient id with its cluster id (the smallest member) and cluster size."""
    valid_df = patients.filter(has_valid_fields(PATIENTS))
    members = connected_components(_build_identity_edges(valid_df)).toDF(
        "patient_id", "cluster_id"
    )
    sizes = members.groupBy("cluster_id").agg((count("*") + 1).alias("cluster_size"))
    roots = sizes.withColumn("patient_id", col("cluster_id"))
    clustered = lookup_join(members, sizes, ["cluster_id"]).unionByName(roots)
    return (
        patient_ids(valid_df)
        .join(clustered, "patient_id", "left")
        .selectExpr(
            "patient_id",
            "coalesce(cluster_id, patient_id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )


def _build_identity_edges(patients: DataFrame) -> DataFrame:
    """Build an edge list that connects all matching ids and grows only linearly with the input."""
    records = patients.select(
        "patient_id",
        "age",
        *(trim_lower(column).alias(column) for column in TEXT_IDENTITY_COLUMNS),
    ).filter(" AND ".join(f"{column} <> ''" for column in TEXT_IDENTITY_COLUMNS))
    # Keep one representative id per identity, as many ids can share one (e.g. a placeholder name).
    identities = materialize(
        records.groupBy(*IDENTITY_COLUMNS).agg(
            F.min("patient_id").alias("first_id"), F.max("patient_id").alias("last_id")
        ),
        "identities",
    )
    exact_matches = lookup_join(
        records, identities.filter("first_id <> last_id"), IDENTITY_COLUMNS
    )
    return exact_matches.select("patient_id", "first_id").union(
        _link_similar_identities(identities)
    )


def _link_similar_identities(identities: DataFrame) -> DataFrame:
    """Sort identities by age per blocking key and link consecutive ones within `MAX_AGE_GAP`.

    A key has at most one identity per wildcard character and age, which bounds the window size.
    """
    shared_households = (
        identities.groupBy(*HOUSEHOLD_COLUMNS).count().filter("count > 1")
    )
    candidates = lookup_join(
        identities, shared_households, HOUSEHOLD_COLUMNS, "left_semi"
    )
    age_window = Window.partitionBy("name_key").orderBy("age", "first_id")
    within_age_gap = col("age") - lag("age").over(age_window) <= MAX_AGE_GAP
    previous_id = when(within_age_gap, lag("first_id").over(age_window))
    return (
        _with_blocking_keys(candidates)
        .select("first_id", previous_id.alias("neighbour"))
        .dropna()
    )


def _with_blocking_keys(identities: DataFrame) -> DataFrame:
    """Generate one blocking key row for each wildcard substitution or insertion in the first name.

    Two names are within edit distance 1 if and only if they share the prefix and suffix around
    some wildcard. Keys are 128-bit hashes, so long names do not widen the shuffled rows.
    """
    wildcards = (
        identities.withColumn("place", explode(expr("sequence(0, length(first_name))")))
        .withColumn("width", explode(lit([0, 1])))
        .filter("place + width <= length(first_name)")
    )
    name_parts = expr("left(first_name, place)"), expr(
        "substr(first_name, place + width + 1)"
    )
    hashes = (xxhash64(lit(seed), *name_parts, *HOUSEHOLD_COLUMNS) for seed in (1, 2))
    return wildcards.select("first_id", "age", struct(*hashes).alias("name_key"))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient ids that likely belong to one person, as exclusion list candidates."""
    return resolve_identities(read_feeds(spark, data_dir).patients)
