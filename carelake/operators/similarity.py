"""Exact nearest-neighbour search of token sets against a dictionary, using prefix filtering.

Similarity is the Dice coefficient. Each query is first compared only with entries containing one
of its rarest tokens. The best match gives the minimum overlap needed to score as high, which
determines how far the prefix must extend to cover all such entries. The search is therefore exact,
and common tokens, which match most entries, are probed only for queries with no close match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from carelake.operators.frames import get_shuffle_partitions
from carelake.operators.joins import lookup_join
from carelake.operators.ranking import top_n_per_group
from carelake.storage.scratch import materialize, scratch_scope

PREFIX_TOKEN_COUNT = 3


def find_nearest_entries(queries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the most similar `entry` for each query `key`, omitting keys with no token overlap.

    Keys and entries are unique strings with distinct `tokens`, which are compared by their 64-bit
    hashes. Ties are broken by `weight` and then by `entry`, both descending.
    """
    token_hashes = transform("tokens", lambda token: xxhash64(token))
    # Queries are small but expensive to match, so Spark must not coalesce them into a few tasks.
    queries = queries.select("key", token_hashes.alias("ours")).repartition(
        get_shuffle_partitions(queries), "key"
    )
    with scratch_scope() as scope:
        entries = materialize(
            dictionary.withColumn("theirs", token_hashes).drop("tokens"), "entries"
        )
        inverted_index = entries.select("entry", explode("theirs").alias("token"))
        queries = materialize(_sort_tokens_by_rarity(queries, inverted_index), "sets")
        initial_matches = _find_best_candidates(
            queries, F.slice("ours", 1, PREFIX_TOKEN_COUNT), inverted_index, entries
        )
        queries = materialize(queries.join(initial_matches, "key"), "first-matches")

        # An entry that shares n tokens scores at most n / (size + n).
        min_overlap = ceil(
            expr("best.shared * size / (size + best.size - best.shared)")
        )
        prefix = F.slice("ours", 1, size("ours") - min_overlap.cast("int") + 1)
        extra_tokens = F.slice(prefix, PREFIX_TOKEN_COUNT + 1, size("ours"))
        extra_matches = _find_best_candidates(
            queries, extra_tokens, inverted_index, entries
        ).withColumnRenamed("best", "rival")
        best_entry = greatest("best", "rival")["entry"].alias("entry")
        return scope.keep(
            queries.join(extra_matches, "key", "left").select("key", best_entry),
            "nearest",
        )


def _sort_tokens_by_rarity(queries: DataFrame, inverted_index: DataFrame) -> DataFrame:
    """Return each query's original `size` and, in `ours`, its indexed tokens, rarest first."""
    token_counts = materialize(inverted_index.groupBy("token").count(), "tokens")
    tokens = queries.select(
        "key", size("ours").alias("size"), explode("ours").alias("token")
    )
    return (
        lookup_join(tokens, token_counts, ["token"], spread_by=["key"])
        .groupBy("key", "size")
        .agg(sort_array(collect_list(struct("count", "token")))["token"].alias("ours"))
    )


def _find_best_candidates(
    queries: DataFrame,
    probe_tokens: Column,
    inverted_index: DataFrame,
    entries: DataFrame,
) -> DataFrame:
    """Return each query's `best` match among entries containing any of its `probe_tokens`."""
    tokens = queries.select("key", explode(probe_tokens).alias("token"))
    pairs = (
        lookup_join(tokens, inverted_index, ["token"], spread_by=["key"])
        .drop("token")
        .distinct()
    )
    pairs = lookup_join(
        pairs.join(queries, "key"), entries, ["entry"], spread_by=["key"]
    )
    sort_key = expr(
        "struct(shared / (size + size(theirs)) score, weight, entry, shared, size(theirs) size)"
    )
    scored = pairs.withColumn("shared", size(array_intersect("ours", "theirs")))
    scored = scored.select("key", sort_key.alias("best"))
    return top_n_per_group(scored, ["key"], [desc("best")], 1, "rank").drop("rank")
