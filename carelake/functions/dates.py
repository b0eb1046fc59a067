"""Column expressions for calendar periods and date filters."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, date_sub, expr, month, trunc, weekday


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to its month, a much cheaper grouping key than the formatted label."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return an integer index that increases by one per calendar month."""
    return F.year(date_col) * 12 + month(date_col)


def in_years(date_col: str, years: Iterable[int | None]) -> Column:
    """Build a predicate matching dates in any of `years`, where None matches null dates.

    Unlike a filter on `year(date_col)`, date ranges allow Parquet predicate pushdown.
    """
    predicates = [
        (
            f"{date_col} IS NULL"
            if year is None
            else f"{date_col} BETWEEN make_date({year}, 1, 1) AND make_date({year}, 12, 31)"
        )
        for year in years
    ]
    return expr(" OR ".join(predicates) or "false")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date_col, weekday(date_col))
