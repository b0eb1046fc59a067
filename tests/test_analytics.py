"""Analytics tests: reports on hand-written rows, and approximate versus exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import pytest

from carelake.analytics.billing import unbilled_procedure_days
from carelake.analytics.claim_amounts import (
    compute_amount_quantiles,
    approx_claim_amount_quantiles,
)
from carelake.analytics.patient_journeys import care_episodes
from carelake.analytics.patient_value import spend_concentration
from carelake.analytics.procedure_bundles import frequent_procedure_bundles
from carelake.analytics.revenue import approx_unique_patients
from carelake.analytics.revenue_corrections import (
    net_monthly_revenue,
    outstanding_claims_estimate,
    revenue_by_state_of_residence,
)
from carelake.quality.monitoring import approx_frequent_keys
from carelake.specs import spec_sql
from tests.brute_force import itemset_counts
from tests.compare import assert_same_rows, query
from tests.rows import DAY, LATE, claim, patient, procedure


def days_later(days: int) -> date:
    return DAY + timedelta(days)


def test_thirty_day_gap_continues_episode(spark, tables):
    folder = tables(
        patients=[patient(), patient()],
        claims=[claim(claim_date=days_later(30)), claim(claim_date=None)],
        procedures=[procedure(procedure_date=days_later(days)) for days in (0, 0, 61)],
    )
    assert_same_rows(
        care_episodes(spark, folder),
        [
            ("P1", 1, DAY, days_later(30), 2, 1, 100.0, 2),
            ("P1", 2, days_later(61), days_later(61), 1, 0, 0.0, 1),
        ],
    )


def test_claim_covers_same_day_and_previous_thirty_days(spark, tables):
    folder = tables(
        patients=[patient()],
        claims=[claim()],
        procedures=[
            procedure(procedure_date=days_later(days)) for days in (-31, -30, 0, 1)
        ],
    )
    unbilled = unbilled_procedure_days(spark, folder).select("procedure_date")
    assert_same_rows(unbilled, [(days_later(-31),), (days_later(1),)])


def test_spend_concentration_omits_empty_buckets(spark, tables):
    folder = tables(
        patients=[patient(patient_id) for patient_id in ("P1", "P2", "P3")],
        claims=[claim()],
    )
    assert_same_rows(
        spend_concentration(spark, folder).select(
            "bucket", "patient_count", "total_spend"
        ),
        [(34, 1, 100.0), (67, 1, 0.0), (100, 1, 0.0)],
    )


def test_net_revenue_counts_only_latest_claim_version(spark, tables):
    folder = tables(
        patients=[patient(), patient()],
        claims=[
            claim("C1", claim_amount=100.0, claim_status="PENDING"),
            claim("C1", claim_amount=80.0, delivery_date=LATE),
            claim("C2", claim_amount=5.0, claim_status="DENIED"),
        ],
    )
    assert_same_rows(
        net_monthly_revenue(spark, folder), [("2024-03", 6, 370.0, 2, 85.0, 80.0)]
    )


def test_attributes_revenue_to_state_of_residence_as_of_claim_date(spark, tables):
    days = [date(2023, 1, 1), LATE - timedelta(1), LATE]
    folder = tables(
        patients=[patient(state="VQ"), patient(state=None, delivery_date=LATE)],
        claims=[claim(f"C{day}", claim_date=day) for day in days]
        + [claim(patient_id="UNKNOWN")],
    )
    assert_same_rows(
        revenue_by_state_of_residence(spark, folder),
        [
            ("VQ", 2023, 1, 100.0, 1),
            ("VQ", 2024, 1, 100.0, 1),
            (None, 2024, 1, 100.0, 0),
        ],
    )


def test_state_revenue_deduplicates_resent_and_corrected_claims(spark, tables):
    claims = [claim("RESENT"), claim("RESENT", delivery_date=LATE)]
    claims += [
        claim("CORRECTED"),
        claim("CORRECTED", claim_amount=30.0, delivery_date=LATE),
    ]
    folder = tables(patients=[patient(), patient()], claims=claims)
    assert_same_rows(
        revenue_by_state_of_residence(spark, folder), [("VQ", 2024, 2, 130.0, 0)]
    )


def test_state_revenue_reconciles_with_dated_net_revenue(spark, dirty_dir):
    state_revenue = revenue_by_state_of_residence(spark, dirty_dir)
    monthly_revenue = net_monthly_revenue(spark, dirty_dir).where("month IS NOT NULL")
    assert_same_rows(
        state_revenue.groupBy().sum("total_claims", "total_revenue"),
        monthly_revenue.groupBy().sum("net_claims", "net_revenue"),
    )


def test_outstanding_estimate_includes_old_and_empty_months(spark, tables):
    april, may = date(2024, 4, 10), date(2024, 5, 10)
    deliveries = [
        (april, april, 150.0),
        (april, may, 50.0),
        (date(2024, 6, 1), LATE, 90.0),
    ]
    deliveries += [(date(2019, 1, 1), LATE, 7.0), (date(1900, 1, 1), may, 500.0)]
    claims = [
        claim(claim_amount=amount, claim_date=service_date, delivery_date=delivery_date)
        for service_date, delivery_date, amount in deliveries
    ]
    assert_same_rows(
        outstanding_claims_estimate(spark, tables(claims=claims)),
        [
            ("1900-01", 500.0, 1.0, 0.0, 0.0),
            ("2019-01", 0.0, 1.0, 0.0, 7.0),
            ("2024-04", 200.0, 1.0, 0.0, 0.0),
            ("2024-05", 0.0, 1.0, 0.0, 0.0),
            ("2024-06", 0.0, 0.75, 50.0, 90.0),
        ],
    )


def test_recent_month_uses_historical_completion_factor(spark, tables):
    may, june = date(2024, 5, 10), date(2024, 6, 10)
    deliveries = [
        (may, may, 75.0),
        (may, june, 25.0),
        (june, june, 300.0),
        (june, LATE, 90.0),
    ]
    claims = [
        claim(claim_amount=amount, claim_date=service_date, delivery_date=delivery_date)
        for service_date, delivery_date, amount in deliveries
    ]
    assert_same_rows(
        outstanding_claims_estimate(spark, tables(claims=claims)),
        [("2024-05", 100.0, 1.0, 0.0, 0.0), ("2024-06", 300.0, 0.75, 100.0, 90.0)],
    )


def test_outstanding_estimate_approximates_late_arriving_amount(spark, samples):
    estimates = (
        outstanding_claims_estimate(spark, str(samples / "sf0.1")).toArrow().to_pandas()
    )
    assert estimates.outstanding_amount.sum() == pytest.approx(
        estimates.arrived_later.sum(), rel=0.25
    )


def test_frequent_bundles_match_brute_force(spark, samples):
    folder = str(samples / "sf0.01")
    sql = f"SELECT list(procedure_code) FROM ({spec_sql('valid_procedures')}) GROUP BY patient_id"
    baskets = [set(codes) for (codes,) in query(folder, sql).fetchall()]
    expected = itemset_counts(baskets, max(20, math.ceil(len(baskets) / 50)))
    assert_same_rows(
        frequent_procedure_bundles(spark, folder),
        [
            (list(codes), len(codes), count, count / len(baskets))
            for codes, count in expected.items()
        ],
    )


@pytest.fixture(params=["dirty", "large"])
def data_dir(request, dirty_dir, samples):
    return dirty_dir if request.param == "dirty" else str(samples / "sf0.1")


def test_approx_unique_patients_are_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT grouping(state, month), state, month, count(*), count(DISTINCT patient_id)
        FROM ({spec_sql("enriched_pairs")}) GROUP BY CUBE (state, month)"""
    exact = {row[:4]: row[4] for row in query(data_dir, sql).fetchall()}
    estimates = approx_unique_patients(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in estimates], exact)
    for row in estimates:
        assert row.unique_patients == pytest.approx(exact[row[:4]], rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"""
        SELECT state, age_group, list(claim_amount ORDER BY claim_amount)
        FROM ({spec_sql("enriched_pairs")}) GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in query(data_dir, sql).fetchall()}
    estimates = approx_claim_amount_quantiles(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in estimates], exact)
    for row in estimates:
        amounts = exact[row[:2]]
        size = len(amounts)
        tolerance = len(amounts) / 1000 + 1
        assert (row.total_claims, row.min_amount, row.max_amount) == (
            size,
            amounts[0],
            amounts[-1],
        )
        for quantile, amount in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )


def test_quantile_sketches_merge_across_partitions_within_error_bound(spark):
    size = 2_000_000
    claims = spark.range(1, size + 1, numPartitions=20).selectExpr(
        "'VQ' AS state", "'ADULT' AS age_group", "double(id) AS claim_amount"
    )
    (row,) = compute_amount_quantiles(claims).collect()
    assert (row.total_claims, row.min_amount, row.max_amount) == (size, 1, size)
    expected = [0.5 * size, 0.9 * size, 0.99 * size]
    assert [row.p50, row.p90, row.p99] == pytest.approx(expected, abs=size / 1000)


@pytest.mark.parametrize("frequent_first", [True, False])
def test_detects_frequent_keys_in_high_cardinality_data(
    spark, tables, configure, frequent_first
):
    configure("spark.sql.files.maxPartitionBytes", 200_000)
    frequent = ["WALK-IN"] * 33_000 + [""] * 200 + ["JUST-RARE"] * 99
    rare = [f"P{n}" for n in range(100_000 - len(frequent))]
    ids = frequent + rare if frequent_first else rare + frequent
    folder = tables(
        procedures=[procedure("R", patient_id) for patient_id in [*ids, None]]
    )
    estimates = approx_frequent_keys(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in estimates],
        [("patient_id", "WALK-IN"), ("patient_id", ""), ("procedure_code", "X")],
    )
    exact = Counter(ids) + Counter(X=len(ids))
    for row in estimates:
        assert row.total_rows == len(ids)
        assert abs(row.estimated_rows - exact[row.key_value]) <= len(ids) / 1000
