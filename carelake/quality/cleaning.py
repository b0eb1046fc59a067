"""Build clean tables from raw feeds by dropping invalid rows and standardising the rest.

Ids are never modified and rows are never deduplicated. Columns not covered by the rules, such
as `delivery_date`, pass through unchanged.
"""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, lit

from carelake.functions.text import title_case, trim_upper
from carelake.operators.joins import lookup_join
from carelake.quality.rules import has_valid_fields, get_excluded_ids
from carelake.settings import RUN_DATE
from carelake.sources.feeds import CLAIMS, PATIENTS, PROCEDURES, Feeds, read_feeds

# The quality score of a row that passes every rule.
MAX_QUALITY_SCORE = 100.0


def clean_patients(
    patients: DataFrame, problem_list: DataFrame, run_date: date = RUN_DATE
) -> DataFrame:
    """Return valid patients who are not on the exclusion list, with title-cased names."""
    valid_df = patients.filter(has_valid_fields(PATIENTS))
    included_df = lookup_join(
        valid_df, get_excluded_ids(problem_list), ["patient_id"], "left_anti"
    )
    name_columns = {
        column: title_case(column) for column in ("first_name", "last_name")
    }
    audit_columns = {
        "data_quality_score": lit(MAX_QUALITY_SCORE),
        "processed_date": lit(run_date),
    }
    return included_df.withColumns(name_columns | audit_columns)


def clean_claims(claims: DataFrame, run_date: date = RUN_DATE) -> DataFrame:
    """Return valid claims with an upper-case status and their age in days as of the run date."""
    return claims.filter(has_valid_fields(CLAIMS)).withColumns(
        {
            "claim_status": trim_upper("claim_status"),
            "days_since_claim": datediff(lit(run_date), "claim_date"),
        }
    )


def clean_procedures(procedures: DataFrame) -> DataFrame:
    """Return valid procedures with title-cased names."""
    valid_df = procedures.filter(has_valid_fields(PROCEDURES))
    return valid_df.withColumn("procedure_name", title_case("procedure_name"))


class CleanTables:
    """Clean tables for a set of feeds, each built lazily on first access."""

    def __init__(self, feeds: Feeds, run_date: date = RUN_DATE):
        self._feeds = feeds
        self._run_date = run_date

    @cached_property
    def patients(self) -> DataFrame:
        return clean_patients(
            self._feeds.patients, self._feeds.problem_list, self._run_date
        )

    @cached_property
    def claims(self) -> DataFrame:
        return clean_claims(self._feeds.claims, self._run_date)

    @cached_property
    def procedures(self) -> DataFrame:
        return clean_procedures(self._feeds.procedures)


def read_clean(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> CleanTables:
    """Read the feeds in `data_dir` and return their clean tables."""
    return CleanTables(read_feeds(spark, data_dir), run_date)
