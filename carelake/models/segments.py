"""Cluster patients by age, spend and utilisation for a finer view than the three risk bands."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log1p,
    row_number,
    stddev_pop,
    struct,
)

from carelake.functions.money import round_for_comparison
from carelake.marts.rollups import with_activity_totals
from carelake.quality.cleaning import read_clean
from carelake.storage.scratch import materialize

# Initialisation modes; the next is tried only if a cluster is empty or the fit does not converge.
INIT_MODES = ("k-means||", *["random"] * 4)

# Training converges when no centroid moves further than this, in standard deviations.
TOLERANCE = 0.02
MAX_PASSES = 300


def segment_patients(
    patients: DataFrame,
    claims: DataFrame,
    procedures: DataFrame,
    segments: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Return the maximum age, activity totals and k-means `segment` for each patient ID."""
    ages = patients.groupBy("patient_id").agg(F.max("age").alias("age"))
    profiles = materialize(with_activity_totals(ages, claims, procedures), "profiles")
    points = profiles.withColumn("point", _standardise_features(profiles))
    # Training on weighted distinct points is cheaper and avoids duplicate initial centroids.
    distinct_points = materialize(
        points.groupBy("point").agg(count("*").alias("patients")), "points"
    )
    if distinct_points.count() <= segments:
        segment_id = row_number().over(Window.orderBy("point")) - 1
        assigned = points.join(
            distinct_points.withColumn("segment", segment_id), "point"
        )
    else:
        features = array_to_vector(col("point"))
        model = _fit_kmeans(
            distinct_points.withColumn("features", features), segments, seed
        )
        assigned = model.transform(points.withColumn("features", features))
    return assigned.select(*profiles.columns, "segment")


def _standardise_features(profiles: DataFrame) -> Column:
    """Scale age and the log-transformed long-tailed totals to zero mean and unit variance."""
    features = [
        col("age"),
        log1p("total_claims"),
        log1p(round_for_comparison("total_claim_amount")),
        log1p("total_procedures"),
    ]
    stats = profiles.select(array(*(struct(avg(x), stddev_pop(x)) for x in features)))
    z_scores = (
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats.first()[0])
    )
    return array(*z_scores)


def _fit_kmeans(points: DataFrame, segments: int, seed: int) -> KMeansModel:
    estimator = KMeans(
        k=segments,
        weightCol="patients",
        predictionCol="segment",
        tol=TOLERANCE,
        maxIter=MAX_PASSES,
    )
    for attempt, init_mode in enumerate(INIT_MODES):
        model = estimator.setInitMode(init_mode).setSeed(seed + attempt).fit(points)
        sizes = model.summary.clusterSizes
        if (
            sum(size > 0 for size in sizes) == segments
            and model.summary.numIter < MAX_PASSES
        ):
            return model
    raise ArithmeticError(
        f"None of {len(INIT_MODES)} starts settled on {segments} segments."
    )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cleaned patients into six segments."""
    clean = read_clean(spark, data_dir)
    return segment_patients(clean.patients, clean.claims, clean.procedures)
