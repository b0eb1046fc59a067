"""Queries that run the corpus operators on a directory of tables. Each takes (spark, sf_dir)."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2

from carelake.llm import (
    bm25,
    bpe,
    capture_index,
    jaccard,
    language,
    neighbours,
    packing,
    pii,
    quality,
    sharding,
    warc,
)
from carelake.llm.tokenizer import TOKEN_DTYPE, get_vocabulary_path
from carelake.session import with_defaults
from carelake.storage.scratch import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
LANGUAGE_PIECES_FILE = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 40

# Pages have no timestamp, so use a fixed crawl time.
CRAWL_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)

# Spark config key for the surrogate secret. The default is public and only suitable for testing.
SURROGATE_KEY = "spark.carelake.surrogate.secret"
TRIAL_KEY = "trial"

# Rows whose id is a multiple of this value are used as search queries.
QUERY_STRIDE = 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return with_defaults(spark).read.parquet(f"{folder}/{name}.parquet")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of every 20th document."""
    docs = read_table(spark, sf_dir, "documents")
    queries = docs.filter(col("doc_id") % QUERY_STRIDE == 0)
    queries = queries.select(col("doc_id").alias("query_id"), "text")
    return bm25.search(bm25.build_index(docs), queries)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of at most 2048 tokens."""
    pieces = packing.explode_pieces(
        build_training_sequences(read_table(spark, sf_dir, "documents"))
    )
    return pieces.select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "window", "step", "rank"),
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    return packing.pack_documents(
        docs, get_vocabulary_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, sf_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_forests(vectors), queries
    )


def archived_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and list the captures in index order."""
    folder = f"{scratch_path(spark, 'crawl')}/archives"
    warc.write_archives(read_table(spark, sf_dir, "pages"), folder, CRAWL_TIME)
    records = warc.read_archives(spark, folder, with_payloads=False)
    return capture_index.build_capture_histories(records).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "warc_date", "line", "capture_number"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = quality.train_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    path = get_vocabulary_path(TOKENIZER_FILE)
    encoded = bpe.encode_documents(read_table(spark, sf_dir, "documents"), path)
    return bpe.decode_documents(encoded, path).select(
        "doc_id",
        (octet_length("ids") / TOKEN_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def surrogate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and count the replacements."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return pii.replace_personal_data(
        docs, get_surrogate_key(spark), count_as="n_replaced"
    )


def get_surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY, TRIAL_KEY)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = language.train_language_model(
        docs.filter(~held_out), get_vocabulary_path(LANGUAGE_PIECES_FILE)
    )
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard.find_jaccard_components(read_table(spark, sf_dir, "documents"))


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by bytes. `slot` is the position within the shard."""
    docs = read_table(spark, sf_dir, "documents")
    return sharding.assign_shards(
        docs, NUM_SHARDS, scratch_path(spark, "slot-maps")
    ).select(
        *("doc_id", "size", "text_crc32", lit("bytes").alias("law"), "shard"),
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        *("virtual_slot", "map_version"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
