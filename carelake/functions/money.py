"""Column expressions for patient lifetime value and for summing and rounding amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

# Dollars that one procedure adds to a patient's lifetime value.
PROCEDURE_VALUE = 500.0


def lifetime_value(spend_col: str, procedure_count_col: str) -> Column:
    """Return claim spend plus a flat value per procedure."""
    return col(spend_col) + PROCEDURE_VALUE * col(procedure_count_col)


def total(amount: Column | str) -> Column:
    """Sum an amount over a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def round_for_comparison(amount: Column | str) -> Column:
    """Round away floating-point error before checking thresholds or ties.

    Claims that total exactly 10,000 can sum to slightly more or less, depending on aggregation
    order across tasks. Rounding to six decimals removes that error but keeps real differences.
    """
    return F.round(amount, 6)


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to the nearest cent."""
    return F.round(amount, 2)
