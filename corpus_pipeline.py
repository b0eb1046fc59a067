"""Five-stage pipeline that converts raw documents into training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. Its output is written to Parquet
and read back by the next stage, so losing an executor recomputes at most one stage.
All stages except the last preserve the input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from carelake.llm import jaccard, language, packing, pii, quality, queries
from carelake.llm.tokenizer import get_vocabulary_path
from carelake.storage.scratch import scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on `lang` and keep rows likely to be in a known language.

    Texts that are null or contain no letters are dropped. Rows with a null `lang` are classified
    like any other. If `lang` is null in every row, all texts that contain a letter are kept.
    """
    model = language.train_language_model(
        docs, get_vocabulary_path(queries.LANGUAGE_PIECES_FILE)
    )
    return language.keep_identified(docs, model)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the rows covered by `labels` and keep high-scoring rows.

    Scores depend only on the text, whether a row is labelled, unlabelled or a duplicate. If there
    are no labels, all rows are kept.
    """
    model = quality.train_quality_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest doc_id in each cluster of exact and near duplicates.

    Identical rows are reduced to one, except that rows without words are always kept.
    """
    return jaccard.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and set `n_chars` to the new text length.

    No rows are dropped. Null text stays null and has a null length.
    """
    pseudonymized = pii.replace_personal_data(docs, queries.get_surrogate_key(spark))
    return pseudonymized.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, returning one row per piece with its token IDs and position.

    Null or empty text becomes a single end-of-document token. Duplicate rows are each packed.
    """
    return packing.explode_pieces(queries.build_training_sequences(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("pii_surrogates", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table and return the packed pieces."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope() as scope:
            docs = scope.keep(stage(spark, docs, sf_dir), name)
    return docs
