"""Strict parsing of a feed's CSV lines into typed rows.

Spark's built-in casts would accept `1e3` or ` 7` as numbers and `2023-1-5` as a date. These
values violate the agreed format, so such lines are flagged as malformed rather than coerced.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    explode,
    from_csv,
    lit,
    nullif,
    split,
    struct,
    when,
)

from carelake.sources.feeds import Feed

# Fields are comma-separated and optionally quoted; embedded quotes are escaped by doubling.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"'}
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'

# The required format for each non-string type.
VALUE_PATTERNS = {
    "int": r"-?[0-9]{1,9}",
    "double": r"-?[0-9]++(?:\.[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse `line_text` into the feed's typed columns and add a `reason` column.

    `reason` is null for a well-formed line, FIELD_COUNT for one with the wrong number of fields
    or invalid quoting, and BAD_VALUE for one with an unparseable value.
    """
    tokenized = _with_fields(lines, list(feed.fields))
    reason = when(col("_fields").isNull(), "FIELD_COUNT")
    columns = {}
    for name, dtype in feed.fields.items():
        text = columns[name] = col(f"_fields.{name}")
        if dtype in VALUE_PATTERNS:
            columns[name] = when(
                _full_match(text, VALUE_PATTERNS[dtype]), text.try_cast(dtype)
            )
            reason = reason.when(text.isNotNull() & columns[name].isNull(), "BAD_VALUE")
    return tokenized.withColumns(columns | {"reason": reason}).drop("_fields")


def _with_fields(lines: DataFrame, names: list[str]) -> DataFrame:
    """Add `_fields`, a struct of the line's unquoted strings; null if the field count is wrong."""
    line, tokens = col("line_text"), col("_cuts")
    has_quotes = line.contains('"')
    plain = struct(
        *(nullif(tokens[i], lit("")).alias(name) for i, name in enumerate(names))
    )
    quoted = from_csv(line, ", ".join(f"{name} string" for name in names), CSV_OPTIONS)
    fields = when(array_size(tokens) == len(names), plain).when(
        has_quotes & _full_match(line, ",".join([FIELD_PATTERN] * len(names))), quoted
    )
    return (
        # Fast path: splitting an unquoted line on commas is far cheaper than the CSV parser.
        lines.withColumn("_cuts", when(~has_quotes, split(line, ",")))
        # The generator blocks predicate pushdown, so downstream filters do not reparse the line.
        .withColumn("_fields", explode(array(fields))).drop("_cuts")
    )


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
