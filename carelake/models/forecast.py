"""Forecast monthly claim volume per state.

Most states have too few claims to estimate their own seasonality, so trend and seasonality are
fit on all states pooled. The total forecast is then allocated by each state's recent share.
"""

import math
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    inline,
    lit,
    struct,
    when,
)

from carelake.functions.dates import month_label, month_index
from carelake.functions.money import total
from carelake.marts.rollups import aggregate_claim_metrics, sums
from carelake.quality.cleaning import read_clean
from carelake.storage.scratch import materialize

# Half-life of the recency weights used for seasonality and state shares.
HALF_LIFE_MONTHS = 24

# Weight a calendar month needs, as a fraction of the largest monthly weight, for its seasonal
# estimate to be used without shrinkage.
EVIDENCE_THRESHOLD = 0.1


def forecast_claims(
    patients: DataFrame, claims: DataFrame, first_month: date, horizon: int = 6
) -> DataFrame:
    """Return forecast and actual claim counts over `horizon` months for each state with history."""
    offset_expr = (month_index("claim_date") - month_index(lit(first_month))).alias(
        "offset"
    )
    counts = materialize(
        aggregate_claim_metrics(
            patients, claims, by_patient=["state"], by_claim=[offset_expr]
        )
        .groupBy("state", "offset")
        .agg(*sums("total_claims")),
        "state-months",
    )
    month_offset = col("offset")
    claim_count = col("total_claims")
    history = dict(
        counts.filter(month_offset < 0)
        .groupBy("offset")
        .agg(F.sum(claim_count))
        .collect()
    )

    latest_offset = max(history, default=-1)
    weighted_total = sum(
        count * _recency_weight(offset - latest_offset)
        for offset, count in history.items()
    )
    share = total(
        when(
            month_offset < 0,
            claim_count * _recency_weight(month_offset - latest_offset),
        )
    ) / (weighted_total or 1)
    monthly_forecasts = (
        struct(
            month_label(add_months(lit(first_month), step)).alias("month"),
            total(when(month_offset == step, claim_count)).alias("actual_claims"),
            (share * volume).alias("forecast_claims"),
        )
        for step, volume in enumerate(project_volume(history, horizon))
    )
    return (
        counts.groupBy("state")
        .agg(
            bool_or(month_offset < 0).alias("has_history"),
            array(*monthly_forecasts).alias("months"),
        )
        .filter("has_history")
        .select("state", inline("months"))
    )


def project_volume(history: dict[int, int], horizon: int) -> list[float]:
    """Forecast monthly claim counts from `history`, keyed by month offset (-1 is the last month).

    Each forecast is the weighted mean of the same calendar month in earlier years, adjusted for
    year-over-year growth. All history is used, weighted by claim count and recency, so outlier
    and placeholder dates have negligible effect. Calendar months with sparse history are shrunk
    toward the overall mean.
    """
    if not history:
        return [0.0] * horizon
    offsets, counts = np.array(sorted(history.items())).T
    log_growth = _estimate_yearly_log_growth(history)
    # Faster growth scales older years up more, so down-weight them by the same factor.
    decay_rate = math.log(2) / HALF_LIFE_MONTHS + max(log_growth, 0) / 12
    log_weights = np.log(counts) + decay_rate * (offsets - offsets.max())
    weights = np.exp(log_weights)
    overall_mean = np.average(counts, weights=weights)

    def forecast_month(step: int) -> float:
        same_month = (step - offsets) % 12 == 0
        weighted_sum = counts[same_month] @ np.exp(
            (log_weights + log_growth * (step - offsets) / 12)[same_month]
        )
        prior_weight = max(
            EVIDENCE_THRESHOLD * weights.max() - weights[same_month].sum(), 0
        )
        return float(
            (weighted_sum + prior_weight * overall_mean)
            / (weights[same_month].sum() + prior_weight)
        )

    return [forecast_month(step) for step in range(horizon)]


def _estimate_yearly_log_growth(history: dict[int, int]) -> float:
    """Return the mean year-over-year log growth, weighted by precision and recency."""
    latest_offset = max(history)
    weighted_growth = 0.0
    total_weight = 0.0
    for offset, count in history.items():
        if prior_year_count := history.get(offset - 12):
            weight = (
                _recency_weight(offset - latest_offset)
                * count
                * prior_year_count
                / (count + prior_year_count)
            )
            weighted_growth += weight * math.log(count / prior_year_count)
            total_weight += weight
    max_weight = max(
        count * _recency_weight(offset - latest_offset)
        for offset, count in history.items()
    )
    return weighted_growth / max(total_weight, EVIDENCE_THRESHOLD * max_weight)


def _recency_weight(offset):
    return 2 ** (offset / HALF_LIFE_MONTHS)


def monthly_claims_forecast(
    spark: SparkSession, data_dir: str, first_month: date = date(2024, 7, 1)
) -> DataFrame:
    """Forecast six months of claims per state and return them alongside the actuals."""
    clean = read_clean(spark, data_dir)
    return forecast_claims(clean.patients, clean.claims, first_month)
