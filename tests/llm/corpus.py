"""Small synthetic test corpora, including deliberate edge cases."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "?!",
    "tab\tand\r\nline\x0bfeeds\x00 and  two   spaces     ",
    "naïve Straße İstanbul ΟΔΟΣ 你好，世界 🙂👩‍👩‍👧 é",
    "it's we'll  <|endoftext|> <|endoftext|>'s 12345, 6.7",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """part score rank shard position size key digest ids root row first original label
    text_hash line url_key query_id component_id sequence_id lang_pred predicted people fills"""


def documents(
    spark: SparkSession, rows: Iterable[tuple], *string_cols: str
) -> DataFrame:
    """Build a DataFrame of doc_id, text and `string_cols`, plus columns with conflicting names."""
    column_types = {"doc_id": pa.int64()} | dict.fromkeys(
        ["text", *string_cols], pa.string()
    )
    return table(spark, rows, column_types)


def table(
    spark: SparkSession, rows: Iterable[tuple], column_types: dict[str, pa.DataType]
) -> DataFrame:
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    extra_cols = dict.fromkeys(CONFLICTING_COLUMNS.split(), lit("extra"))
    return spark.createDataFrame(arrow_table).withColumns(extra_cols)


def edge_case_rows(first_id: int) -> list[tuple]:
    """The odd texts, a repeated row and a row without an id."""
    duplicate = (first_id - 1, "one row that was delivered twice over")
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate,
        duplicate,
        (None, "a row without an id"),
    ]


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 3000
) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return words
