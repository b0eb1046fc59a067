"""Column expressions that classify patients into risk bands and age groups."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from carelake.functions.money import round_for_comparison

# Exclusive lower bounds on spend, in dollars, for the medium and high risk bands.
MEDIUM_RISK_THRESHOLD = 10_000
HIGH_RISK_THRESHOLD = 50_000

# Inclusive lower bounds for the adult and senior age groups.
ADULT_MIN_AGE = 18
SENIOR_MIN_AGE = 65


def risk_band(spend: Column | str) -> Column:
    """Classify spend as LOW, MEDIUM or HIGH. Boundary values get the lower band; null is LOW."""
    spend = round_for_comparison(spend)
    return (
        when(spend > HIGH_RISK_THRESHOLD, "HIGH")
        .when(spend > MEDIUM_RISK_THRESHOLD, "MEDIUM")
        .otherwise("LOW")
    )


def age_group(age_col: str = "age") -> Column:
    """Classify age as PEDIATRIC, ADULT or SENIOR in a column named `age_group`."""
    age = col(age_col)
    group = when(age < ADULT_MIN_AGE, "PEDIATRIC").when(age < SENIOR_MIN_AGE, "ADULT")
    return group.otherwise("SENIOR").alias("age_group")
