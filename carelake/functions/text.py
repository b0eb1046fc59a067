"""Text normalisation expressions. Trimming removes spaces (U+0020) only; tabs are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    trim,
    upper,
)


def title_case(text: Column | str) -> Column:
    """Trim a name and capitalise each space-separated word."""
    return initcap(trim(text))


def trim_upper(text: Column | str) -> Column:
    """Trim and uppercase a label, such as a claim status."""
    return upper(trim(text))


def trim_lower(text: Column | str) -> Column:
    """Trim and lowercase text for case-insensitive comparison."""
    return lower(trim(text))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or only spaces. Null input returns null."""
    return trim(text) == ""


def trigrams(text: Column) -> Column:
    """Extract the distinct character trigrams from the text."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))")))
