"""Validation rules shared by cleaning and all quality reports.

Each rule maps a failure code to the SQL predicate that a valid row must satisfy. Rules apply to
raw values, before any trimming, and a predicate that evaluates to null counts as a failure.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, expr, lit, when

from carelake.operators.joins import lookup_join
from carelake.sources.feeds import CLAIMS, PATIENTS, PROCEDURES, Feed, Feeds

FIELD_RULES = {
    PATIENTS: {
        "MISSING_ID": "patient_id <> ''",
        "MISSING_FIRST_NAME": "first_name IS NOT NULL",
        "MISSING_LAST_NAME": "last_name IS NOT NULL",
        "BAD_AGE": "age BETWEEN 0 AND 120",
    },
    CLAIMS: {
        "MISSING_ID": "claim_id IS NOT NULL",
        "MISSING_PATIENT": "patient_id IS NOT NULL",
        "BAD_AMOUNT": "claim_amount > 0 AND claim_amount < 1000000",
    },
    PROCEDURES: {
        "MISSING_ID": "procedure_id IS NOT NULL",
        "MISSING_PATIENT": "patient_id IS NOT NULL",
        "MISSING_CODE": "procedure_code IS NOT NULL",
    },
}

# Patients must also be absent from the exclusion list; `prepare_validation_rows` adds `is_listed`.
RULES = FIELD_RULES | {PATIENTS: FIELD_RULES[PATIENTS] | {"LISTED": "NOT is_listed"}}


def has_valid_fields(feed: Feed) -> Column:
    """Combine all field rules into one predicate that can be pushed down to the scan."""
    return expr(
        " AND ".join(f"({condition})" for condition in FIELD_RULES[feed].values())
    )


def fails_rule(feed: Feed, rule: str) -> Column:
    """Return whether a row from `prepare_validation_rows` fails the rule; never null."""
    return expr(f"({RULES[feed][rule]}) IS NOT TRUE")


def failure_count(feed: Feed) -> Column:
    """Count the rules that a row from `prepare_validation_rows` fails."""
    return expr(
        " + ".join(f"IF({condition}, 0, 1)" for condition in RULES[feed].values())
    )


def failed_rules(feed: Feed) -> Column:
    """Return the sorted names of the rules that a row from `prepare_validation_rows` fails."""
    rule_names = (when(fails_rule(feed, rule), rule) for rule in sorted(RULES[feed]))
    return array_compact(array(*rule_names))


def get_excluded_ids(problem_list: DataFrame) -> DataFrame:
    """Return the distinct non-null patient ids on the exclusion list."""
    return problem_list.select("patient_id").dropna().distinct()


def flag_excluded(df: DataFrame, problem_list: DataFrame) -> DataFrame:
    """Add `is_listed`: whether the row's patient id is on the exclusion list."""
    excluded_ids = get_excluded_ids(problem_list).withColumn("is_listed", lit(True))
    return lookup_join(df, excluded_ids, ["patient_id"], "left").fillna(
        {"is_listed": False}
    )


def prepare_validation_rows(feeds: Feeds, feed: Feed) -> DataFrame:
    """Return a feed's raw rows with every column that its rules reference."""
    return (
        flag_excluded(feeds[feed], feeds.problem_list)
        if feed is PATIENTS
        else feeds[feed]
    )
