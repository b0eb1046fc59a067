"""Estimate a price per procedure code from same-day claim amounts.

A visit is a patient-day with claims and n procedures. The prices minimise the sum over visits
of (billed amount - sum of prices)^2 / n plus the sum over codes of (price - flat value)^2,
which shrinks rarely billed codes towards the flat value. This is a weighted linear regression
on each code's premium over the flat value. Spark solves it exactly in one pass for up to 4096
codes, and iteratively beyond that. In both cases, the result is checked for optimality.
"""

from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    row_number,
    sort_array,
    struct,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StructField, StructType

from carelake.functions.money import PROCEDURE_VALUE, total
from carelake.marts.rollups import (
    ACTIVITY_TOTALS,
    build_activity_events,
    activity_total_aggs,
    sums,
)
from carelake.operators.frames import union_all
from carelake.operators.joins import lookup_join
from carelake.quality.cleaning import read_clean
from carelake.storage.scratch import materialize

# Convergence tolerance: the maximum remaining correction, relative to max(|price|, $1).
TOLERANCE = 1e-4


def fit_prices(
    claims: DataFrame,
    procedures: DataFrame,
    solver: str = "auto",
    max_passes: int = 1000,
) -> DataFrame:
    """Return the billed procedure count and fitted price for each procedure code.

    Raises ArithmeticError if the prices have not converged.
    """
    code_no = row_number().over(Window.orderBy("procedure_code")) - 1
    code_lookup = materialize(
        procedures.select("procedure_code").distinct().withColumn("code_no", code_no),
        "code-book",
    )
    num_codes = code_lookup.count()
    if not num_codes:
        return code_lookup.selectExpr(
            "procedure_code", "0L billed_procedures", "0D fitted_price"
        )

    visits = _build_visit_examples(
        build_activity_events(claims, procedures), code_lookup
    )
    examples = _with_sparse_features(
        union_all([visits, _build_prior_examples(code_lookup)]), num_codes
    )
    model = LinearRegression(
        weightCol="weight",
        fitIntercept=False,
        solver=solver,
        maxIter=max_passes,
        tol=1e-14,
    ).fit(examples)

    prices = materialize(
        _aggregate_prices_by_code(model.transform(examples)).join(
            code_lookup, "code_no"
        ),
        "prices",
    )
    max_correction = TOLERANCE * greatest(F.abs("fitted_price"), lit(1))
    if num_unconverged := prices.filter(F.abs("correction") > max_correction).count():
        raise ArithmeticError(
            f"{num_unconverged} prices have not converged in {max_passes} passes."
        )
    return prices.select("procedure_code", "billed_procedures", "fitted_price")


def _aggregate_prices_by_code(predictions: DataFrame) -> DataFrame:
    """Return each code's price and its optimal `correction` with all other prices held fixed."""
    vector = unwrap_udt("features")
    is_prior = col("is_prior")
    return (
        predictions.select(
            isnotnull("code_no").alias("is_prior"),
            "weight",
            expr("label - prediction").alias("residual"),
            inline(arrays_zip(vector.indices, vector.values)).alias("code_no", "times"),
        )
        .groupBy("code_no")
        .agg(
            total(when(~is_prior, col("times")))
            .cast("bigint")
            .alias("billed_procedures"),
            (PROCEDURE_VALUE + F.max(when(is_prior, col("residual")))).alias(
                "fitted_price"
            ),
            expr(
                "sum(weight * times * residual) / sum(weight * times * times) AS correction"
            ),
        )
    )


def _build_visit_examples(events: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Build one example per visit: counts by code and the amount billed above the flat value."""
    daily_code_totals = (
        lookup_join(
            events.filter("day IS NOT NULL"), code_lookup, ["procedure_code"], "left"
        )
        .groupBy("patient_id", "day", "code_no")
        .agg(*activity_total_aggs())
    )
    line_item = struct("code_no", col("total_procedures").cast("double").alias("times"))
    line_items = sort_array(collect_list(when(col("code_no").isNotNull(), line_item)))
    return (
        daily_code_totals.groupBy("patient_id", "day")
        .agg(line_items.alias("lines"), *sums(*ACTIVITY_TOTALS))
        .filter("total_claims > 0 AND total_procedures > 0")
        .selectExpr(
            "lines.code_no AS indices",
            "lines.times AS values",
            f"total_claim_amount - {PROCEDURE_VALUE}D * total_procedures AS label",
            "1 / total_procedures AS weight",
        )
    )


def _build_prior_examples(code_lookup: DataFrame) -> DataFrame:
    """Build one example per code to shrink its premium towards zero; its prediction is -premium.

    The feature value is -1, which no visit has, because Spark would ignore a constant feature.
    """
    return code_lookup.selectExpr(
        "*",
        "array(code_no) AS indices",
        "array(-1D) AS values",
        "0D AS label",
        "1D AS weight",
    )


def _with_sparse_features(examples: DataFrame, num_features: int) -> DataFrame:
    """Convert `indices` and `values` to a sparse `features` vector via a Parquet round trip."""
    vector = expr(f"struct(0Y AS type, {num_features} AS size, indices, values)")
    base_schema = examples.drop("indices", "values").schema
    schema = StructType([*base_schema, StructField("features", VectorUDT())])
    return materialize(
        examples.select(*base_schema.names, vector.alias("features")), "visits", schema
    )


def procedure_price_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-code prices that could replace the flat value in the lifetime value calculation."""
    clean = read_clean(spark, data_dir)
    return fit_prices(clean.claims, clean.procedures)
