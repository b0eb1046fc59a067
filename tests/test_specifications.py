"""Tests comparing each job with its SQL specification on dirty, skewed and empty tables."""

import pytest

from carelake.jobs import JOBS
from carelake.operators import joins
from carelake.specs import has_spec, spec_sql
from tests.compare import assert_matches_sql, explain_plan

JOBS_WITH_SPECS = [name for name in JOBS if has_spec(name)]

# Together, these jobs cover every type of salted join.
SALTED_JOBS = [
    "patient_summary",
    "claims_enriched",
    "procedure_analytics",
    "ingest_claims_csv",
    "claims_upsert",
    "claim_amount_outliers",
    "claim_preceding_procedure",
    "stream_same_day_match",
]


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_matches_spec(spark, dirty_dir, name):
    result_df = JOBS[name](spark, dirty_dir)
    assert_matches_sql(result_df, dirty_dir, spec_sql(name))
    for expensive_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert expensive_operator not in explain_plan(result_df)


@pytest.mark.parametrize("name", SALTED_JOBS)
def test_job_matches_spec_with_salted_joins(
    spark, dirty_dir, as_if_large, monkeypatch, name
):
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)
    assert_matches_sql(JOBS[name](spark, dirty_dir), dirty_dir, spec_sql(name))


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_feeds(spark, tables, name):
    empty_dir = tables()
    result_df = JOBS[name](spark, empty_dir)
    if has_spec(name):
        assert_matches_sql(result_df, empty_dir, spec_sql(name))
    else:
        assert result_df.collect() == []
