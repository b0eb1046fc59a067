"""Procedure code co-occurrence within a visit or across a patient's history."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, size, sort_array, when

from carelake.operators.cooccurrence import count_cooccurrences
from carelake.operators.itemsets import frequent_itemsets
from carelake.quality.cleaning import read_clean
from carelake.storage.scratch import materialize


def compute_code_pair_lift(procedures: DataFrame, min_visits: int = 5) -> DataFrame:
    """Compute lift for code pairs that co-occur in at least `min_visits` visits.

    To avoid a self-join on procedures, each visit is aggregated to a set of codes (bounded by
    the code dictionary size) and identical sets are collapsed into one weighted row. Each window
    partition holds a single row of the code-by-code co-occurrence matrix.
    """
    code_sets = materialize(
        procedures.filter("procedure_date IS NOT NULL")
        .groupBy("patient_id", "procedure_date")
        .agg(sort_array(collect_set("procedure_code")).alias("items"))
        .groupBy("items")
        .agg(count("*").alias("copies")),
        "code-sets",
    )
    cooccurrences = count_cooccurrences(code_sets).toDF(
        "code_a", "code_b", "visits_both"
    )
    diagonal_count = F.max(when(col("code_a") == col("code_b"), col("visits_both")))
    total_visits = code_sets.agg(F.sum("copies")).scalar()
    return (
        cooccurrences.withColumn(
            "visits_a", diagonal_count.over(Window.partitionBy("code_a"))
        )
        .withColumn("visits_b", diagonal_count.over(Window.partitionBy("code_b")))
        .filter((col("code_a") < col("code_b")) & (col("visits_both") >= min_visits))
        .withColumn("lift", expr("visits_both / visits_a / visits_b") * total_visits)
    )


def find_frequent_code_sets(
    procedures: DataFrame,
    min_patients: int = 20,
    min_support: Fraction = Fraction(2, 100),
) -> DataFrame:
    """Find frequent itemsets of two or more codes, using each patient's full history as a basket."""
    baskets = materialize(
        procedures.groupBy("patient_id")
        .agg(collect_set("procedure_code").alias("items"))
        .select("items"),
        "code-sets",
    )
    total_patients = baskets.count()
    bundles = frequent_itemsets(
        baskets, max(min_patients, math.ceil(min_support * total_patients))
    )
    return bundles.select(
        col("items").alias("procedure_codes"),
        size("items").alias("bundle_size"),
        col("freq").alias("patient_count"),
        (col("freq") / total_patients).alias("support"),
    )


def same_day_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-occurrence counts and lift for same-day procedure code pairs."""
    return compute_code_pair_lift(read_clean(spark, data_dir).procedures)


def frequent_procedure_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of procedure codes across patients."""
    return find_frequent_code_sets(read_clean(spark, data_dir).procedures)
