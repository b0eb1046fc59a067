"""Predict procedure codes from procedure names, to impute missing codes and spot incorrect ones.

A name seen in training gets its most frequent code. An unseen name, such as a typo or an
abbreviation, gets the code whose most common name has the highest trigram overlap with it.
Names are deduplicated first, so matching scales with distinct names rather than row count.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    regexp_replace,
    struct,
)

from carelake.functions.text import trigrams, trim_upper
from carelake.marts.rollups import sums
from carelake.operators.joins import lookup_join
from carelake.operators.similarity import find_nearest_entries
from carelake.settings import CUTOFF
from carelake.sources.feeds import read_feeds
from carelake.storage.scratch import materialize


def suggest_codes(training: DataFrame, procedures: DataFrame) -> DataFrame:
    """Add a `suggested_code` to `procedures`, learned from the labeled rows of `training`.

    Rows with a null procedure name are dropped.
    """
    procedures = procedures.filter("procedure_name IS NOT NULL")
    name_lookup = materialize(_build_name_lookup(training), "known-names")
    distinct_names = (
        procedures.select("procedure_name").distinct().withColumn("name", _name_key())
    )
    unseen_names = (
        distinct_names.select("name").distinct().join(name_lookup, "name", "left_anti")
    )
    name_to_code = name_lookup.select("name", "code").union(
        _find_nearest_codes(unseen_names, name_lookup)
    )
    fallback_code = name_lookup.agg(_max_struct("uses", "code")["code"]).scalar()
    suggestions = distinct_names.join(name_to_code, "name", "left").select(
        "procedure_name", coalesce("code", fallback_code).alias("suggested_code")
    )
    joined = lookup_join(
        procedures, materialize(suggestions, "suggestions"), ["procedure_name"]
    )
    return joined.select(*procedures.columns, "suggested_code")


def _build_name_lookup(training: DataFrame) -> DataFrame:
    """Return each normalized name with its most frequent `code` and that pair's count, `uses`."""
    return (
        training.dropna(subset=["procedure_name", "procedure_code"])
        .groupBy("procedure_name", col("procedure_code").alias("code"))
        .agg(count("*").alias("uses"))
        .groupBy(_name_key().alias("name"), "code")
        .agg(*sums("uses"))
        .groupBy("name")
        .agg(_max_struct("uses", "code").alias("best"))
        .select("name", "best.*")
    )


def _find_nearest_codes(names: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Match each name to the code whose most common name has the highest trigram overlap.

    Ties go to the more frequent code.
    """
    # Pad each word separately so that word order does not matter.
    padded = concat(lit("  "), regexp_replace("name", r"\s+", "  "), lit("  "))
    tokens = trigrams(padded).alias("tokens")
    canonical_names = (
        name_lookup.groupBy("code")
        .agg(_max_struct("uses", "name").alias("best"))
        .select("code", "best.*")
    )
    return find_nearest_entries(
        names.select(col("name").alias("key"), tokens),
        canonical_names.select(
            col("code").alias("entry"), col("uses").alias("weight"), tokens
        ),
    )


def _name_key() -> Column:
    return lower(trim_upper("procedure_name"))


def _max_struct(*columns: str) -> Column:
    return F.max(struct(*columns))


def procedure_code_suggestion(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train on procedures up to `cutoff` and suggest a code for each later procedure."""
    feeds = read_feeds(spark, data_dir)
    new_procedures = feeds.delivered_after(cutoff).procedures
    return suggest_codes(
        feeds.delivered_through(cutoff).procedures,
        new_procedures.select("procedure_id", "procedure_name", "procedure_code"),
    )
