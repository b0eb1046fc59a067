"""Exact n-gram Jaccard self-join using PartEnum signatures, reduced to connected components.

1. Profile: count each text's shingles and detect hot signatures, which occur in many texts.
2. Match: shuffle the packed signatures to find those shared by several texts. The smallest
   holder (text key plus band) of a shared signature is its anchor. Hot signatures have known
   anchors and need not be co-located, so they are spread evenly to avoid skew.
3. Prefix filter: each text skips its most frequent signatures, up to its spare count. Similar
   texts still share a remaining signature, so they land in the candidate pool of its anchor.
4. Verify: compute exact similarities within each pool. A pool too large for one task is split
   into blocks, and then only texts outside its largest component are compared across blocks.

No step enumerates pairs: a pool emits one edge per text, which is enough to build the components.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    desc_nulls_first,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from carelake.llm.arrays import (
    Ragged,
    unique_counts,
    narrowed,
    run_offsets,
    concat_ragged,
)
from carelake.llm.batches import (
    Batches,
    rebatch_by_bytes,
    groups,
    ragged_to_list_array,
    ragged_to_arrow,
    arrow_to_ragged,
    rebatch_by_key,
)
from carelake.llm.frames import (
    get_default_parallelism,
    select_id_and_text,
    compute_num_partitions,
    broadcast_or_salted_join,
    total,
    sanitize_text,
)
from carelake.llm.partenum import Scheme, Signatures, cluster_similar_sets
from carelake.llm.shingles import build_shingle_sets
from carelake.operators.components import connected_components
from carelake.operators.frames import get_shuffle_partitions
from carelake.operators.joins import lookup_join
from carelake.storage.scratch import materialize, scratch_scope

# A signature is hot if it occurs this many times in one batch (a few megabytes of text).
HOT_SIGNATURE_MIN_DOCS = 8

# Maximum number of hot signatures shipped in task closures; any others are shuffled as usual.
MAX_HOT_SIGNATURES = 1 << 18

SIGNATURES_PER_BUCKET = 6_000_000

# Maximum shingles per pool block, and the lower bound when shrinking blocks to balance the load.
BLOCK_SHINGLES = 500_000
MIN_BLOCK_SHINGLES = 30_000

PROFILE_SCHEMA = """doc_id long, digest binary, size long, signatures long,
    bands array<struct<band long, spare long>>,
    crowds array<struct<signature long, holders long, anchor long>>"""
PACKED_BUCKET_SCHEMA = "bucket int, holders binary, sizes binary, codes binary"
MATCH_SCHEMA = "holder long, commonness int, anchor long, signatures long"

# A text's key is its digest hash with these bits cleared. A holder ID stores a band in them.
BAND_MASK = 0b11


class _HotSignatures(NamedTuple):
    """Hot signatures with their estimated holder counts and anchor holder IDs."""

    signatures: np.ndarray
    holders: np.ndarray
    anchors: np.ndarray


def find_jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and component_size for each input row.

    Each text is represented by its distinct shingles of `width` words; a shorter text forms a
    single shingle. Two rows are connected if the Jaccard similarity of their shingle sets is
    greater than or equal to `threshold`. component_id is the smallest doc_id in the connected
    component, and component_size is its row count. Shingles are compared by 64-bit hashes.

    Null texts and texts without words have an empty set and match nothing. Rows with a null ID are
    matched like any other, and duplicate rows match each other. Other columns are ignored, and
    empty input produces an empty result.
    """
    components = _assign_components(docs, threshold, width, block_shingles)
    return components.select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("members", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest doc_id in each component (see `find_jaccard_components`).

    Rows are returned unchanged, and exact duplicates are reduced to one copy. Rows without words
    match nothing, so all of them are kept.
    """
    components = _assign_components(docs, threshold, width, block_shingles)
    representatives = materialize(
        components.select("digest", "first").dropna().distinct(), "first-copies"
    )
    rows = docs.select(struct("*").alias("row"), _text_digest(sanitize_text()))
    rows = broadcast_or_salted_join(
        rows, representatives, ["digest"], "left", payload=64
    )
    is_representative = expr(
        "digest = first.digest AND CAST(row.doc_id AS long) <=> first.doc_id"
    )
    singletons = rows.filter(col("first").isNull())
    return singletons.union(
        rows.filter(is_representative).dropDuplicates(["digest"])
    ).select("row.*")


def _assign_components(
    docs: DataFrame, threshold: float, width: int, block_shingles: int
) -> DataFrame:
    """Return each row's doc_id, digest and size along with its component.

    `first` is the component's representative and `members` is its row count. Both are null for
    singletons.
    """
    texts = (
        select_id_and_text(docs)
        .select("*", _text_digest("text"))
        .select("*", _digest_key())
    )
    with scratch_scope() as scope:
        scheme, profiles = _profile_texts(texts, Scheme.for_threshold(threshold), width)
        set_stats = materialize(
            profiles.select(_digest_key(), "digest", "size", "bands").distinct(), "sets"
        )
        candidate_anchors = materialize(
            _select_candidate_anchors(
                _match_signatures(texts, profiles, scheme, width), set_stats
            ),
            "offers",
        )
        members = materialize(
            _build_candidate_pools(candidate_anchors, set_stats), "pool-members"
        )
        roots = _verify_candidates(members, texts, scheme, width, block_shingles)

        rows = profiles.select("doc_id", "digest", "size")
        rows = materialize(_with_root(rows, roots), "classes")
        sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "digest")
        representatives = (
            rows.filter("size > 0")
            .groupBy("root")
            .agg(F.min(sort_key).alias("first"), count("*").alias("members"))
            .filter("members > 1")
        )
        return scope.keep(
            lookup_join(rows, representatives, ["root"], "left").drop("root"),
            "components",
        )


def _text_digest(text: Column | str) -> Column:
    return substring(unhex(sha2(text, 256)), 1, 16).alias("digest")


def _digest_key() -> Column:
    return xxhash64("digest").bitwiseAND(~BAND_MASK).alias("key")


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    df = lookup_join(df, roots.withColumnRenamed("node", "digest"), ["digest"], "left")
    return df.withColumn("root", coalesce("root", "digest"))


def _compute_signatures(
    batches: Batches, scheme: Scheme, width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Ragged, Signatures, np.ndarray]]:
    """Compute signatures for the distinct texts in each batch.

    Yields the batch, each row's index into the distinct texts, and their shingle sets, signatures
    and holder IDs.
    """
    for batch in rebatch_by_bytes(batches):
        keys, first_indices, inverse = np.unique(
            batch["key"], return_index=True, return_inverse=True
        )
        shingle_sets = build_shingle_sets(batch["text"].take(first_indices), width)
        signatures = scheme.sign(shingle_sets)
        yield batch, inverse, shingle_sets, signatures, keys[
            signatures.sets
        ] | signatures.bands & BAND_MASK


def _profile_texts(
    texts: DataFrame, scheme: Scheme, width: int
) -> tuple[Scheme, DataFrame]:
    """Refine the scheme until no band is too coarse, and return it with the per-row profiles."""

    def profile_batches(batches: Batches) -> Batches:
        for batch, inverse, shingle_sets, signatures, holder_ids in _compute_signatures(
            batches, scheme, width
        ):
            bands_per_set = Ragged.from_owners(
                np.arange(len(holder_ids)), signatures.sets, shingle_sets.rows
            )
            bands = pa.record_batch(
                {"band": signatures.bands, "spare": signatures.spare}
            )
            hot_signatures = _find_local_hot_signatures(signatures.values, holder_ids)
            # Attach the batch's hot signatures to its first row.
            hot_offsets = np.append(0, np.full(len(batch), len(hot_signatures)))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "size": shingle_sets.sizes[inverse],
                    "signatures": bands_per_set.sums(signatures.values.sizes)[inverse],
                    "bands": ragged_to_list_array(
                        Ragged(bands.to_struct_array(), bands_per_set.offsets)
                    ).take(inverse),
                    "crowds": ragged_to_list_array(Ragged(hot_signatures, hot_offsets)),
                }
            )

    profiles = materialize(
        texts.mapInArrow(profile_batches, PROFILE_SCHEMA), "profiles"
    )
    too_coarse = (
        profiles.select(inline("bands")).filter("spare < 0").agg(collect_set("band"))
    )
    bands = too_coarse.first()[0]
    return (
        _profile_texts(texts, scheme.refined(bands), width)
        if bands
        else (scheme, profiles)
    )


def _find_local_hot_signatures(
    signatures: Ragged, holder_ids: np.ndarray
) -> pa.StructArray:
    values, counts = unique_counts(signatures.values)
    values = values[counts >= HOT_SIGNATURE_MIN_DOCS]
    counts = counts[counts >= HOT_SIGNATURE_MIN_DOCS]
    hot_indices = _lookup_indices(values, signatures.values)
    anchors = np.full(len(values), np.iinfo(np.int64).max)
    np.minimum.at(
        anchors,
        hot_indices[hot_indices >= 0],
        holder_ids[signatures.owners[hot_indices >= 0]],
    )
    hot_signatures = {
        "signature": values.view(np.int64),
        "holders": counts,
        "anchor": anchors,
    }
    return pa.record_batch(hot_signatures).to_struct_array()


def _lookup_indices(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `table`, or -1 if it is missing."""
    return pc.index_in(values, pa.array(table)).fill_null(-1).to_numpy()


def _collect_hot_signatures(profiles: DataFrame) -> _HotSignatures:
    most_frequent = (
        profiles.select(inline("crowds"))
        .groupBy("signature")
        .agg(F.sum("holders").alias("holders"), F.min("anchor"))
        .orderBy(desc("holders"), "signature")
        .limit(MAX_HOT_SIGNATURES)
    )
    signatures, holder_counts, anchors = (
        column.to_numpy() for column in most_frequent.toArrow().columns
    )
    return _HotSignatures(signatures.view(np.uint64), holder_counts, anchors)


def _match_signatures(
    texts: DataFrame, profiles: DataFrame, scheme: Scheme, width: int
) -> DataFrame:
    """Count each holder's shared signatures by anchor and log2 frequency (`commonness`).

    Within a bucket, signatures are encoded as 32-bit codes. Collisions only overestimate their
    frequency. Codes below MAX_HOT_SIGNATURES are reserved as indices into the hot signatures.
    """
    hot_signatures = _collect_hot_signatures(profiles)
    num_buckets = max(
        compute_num_partitions(
            total(profiles, col("signatures")), SIGNATURES_PER_BUCKET
        ),
        get_default_parallelism(texts),
    )

    def pack_signatures(batches: Batches) -> Batches:
        for *_, signatures, holder_ids in _compute_signatures(
            _drop_frequent_duplicates(batches), scheme, width
        ):
            values = signatures.values.values
            holder_indices = signatures.values.owners
            hot_indices = _lookup_indices(hot_signatures.signatures, values)
            codes = values.astype(np.uint32)
            codes[codes < MAX_HOT_SIGNATURES] += MAX_HOT_SIGNATURES
            bucket_hashes = (values >> np.uint64(32)).astype(np.int64)
            hot_positions = np.flatnonzero(hot_indices >= 0)
            codes[hot_positions], bucket_hashes[hot_positions] = (
                hot_indices[hot_positions],
                holder_ids[holder_indices[hot_positions]] >> 32,
            )
            yield _pack_buckets(
                bucket_hashes % num_buckets, holder_ids[holder_indices], codes
            )

    def match_buckets(batches: Batches) -> Batches:
        for _, bucket_batches in groups(batches, "bucket"):
            yield _count_shared_signatures(
                pa.concat_batches(list(bucket_batches)), hot_signatures
            )

    packed = texts.select("key", "text").mapInArrow(
        pack_signatures, PACKED_BUCKET_SCHEMA
    )
    return packed.repartitionById(num_buckets, "bucket").mapInArrow(
        match_buckets, MATCH_SCHEMA
    )


def _drop_frequent_duplicates(batches: Batches) -> Batches:
    """Drop duplicates of texts that were frequent in an earlier batch of the same task."""
    frequent_keys = np.zeros(0, np.int64)
    for batch in rebatch_by_bytes(batches):
        batch = batch.filter(_lookup_indices(frequent_keys, batch["key"]) < 0)
        keys, counts = unique_counts(batch["key"].to_numpy())
        frequent_keys = np.append(frequent_keys, keys[counts >= HOT_SIGNATURE_MIN_DOCS])
        yield batch


def _pack_buckets(
    buckets: np.ndarray, holder_ids: np.ndarray, codes: np.ndarray
) -> pa.RecordBatch:
    """Pack each bucket into one row of codes, holder IDs and code counts per holder."""
    order = np.argsort(narrowed(buckets), kind="stable")
    buckets = buckets[order]
    holder_ids = holder_ids[order]
    bucket_runs = run_offsets(buckets)
    holder_runs = run_offsets(buckets, holder_ids)
    holder_offsets = np.searchsorted(holder_runs, bucket_runs)
    columns = {
        "bucket": buckets[bucket_runs[:-1]].astype(np.int32),
        "holders": ragged_to_arrow(
            Ragged(holder_ids[holder_runs[:-1]], holder_offsets)
        ),
        "sizes": ragged_to_arrow(
            Ragged(np.diff(holder_runs).astype(np.int32), holder_offsets)
        ),
        "codes": ragged_to_arrow(Ragged(codes[order], bucket_runs)),
    }
    return pa.record_batch(columns)


def _count_shared_signatures(
    packed: pa.RecordBatch, hot_signatures: _HotSignatures
) -> pa.RecordBatch:
    holder_ids, holder_indices = np.unique(
        arrow_to_ragged(packed["holders"], np.int64).values, return_inverse=True
    )
    entries = arrow_to_ragged(packed["codes"], np.uint32).values.astype(np.int64) << 31
    entries |= np.repeat(
        holder_indices.astype(np.int32),
        arrow_to_ragged(packed["sizes"], np.int32).values,
    )
    entries.sort()
    # Nearly all codes occur only once, so drop those before allocating more arrays.
    codes = (entries >> 31).astype(np.uint32)
    is_repeated = (codes == np.roll(codes, 1)) | (codes == np.roll(codes, -1))
    entries, _ = unique_counts(entries[is_repeated | (codes < MAX_HOT_SIGNATURES)])

    holder_indices = entries & 0x7FFFFFFF
    code_offsets = run_offsets(entries >> 31)
    codes = entries[code_offsets[:-1]] >> 31
    run_lengths = np.diff(code_offsets)
    counts = run_lengths.copy()
    anchors = holder_ids[holder_indices[code_offsets[:-1]]]
    is_hot = codes < MAX_HOT_SIGNATURES
    counts[is_hot], anchors[is_hot] = (
        hot_signatures.holders[codes[is_hot]],
        hot_signatures.anchors[codes[is_hot]],
    )
    group_columns = {
        "holder": holder_ids[holder_indices],
        "commonness": np.repeat(np.log2(counts).astype(np.int32), run_lengths),
        "anchor": np.repeat(anchors & ~BAND_MASK, run_lengths),
    }
    shared = pa.table(group_columns).filter(group_columns["commonness"] > 0)
    aggregated = shared.group_by(list(group_columns), use_threads=False).aggregate(
        [([], "count_all")]
    )
    columns = [
        aggregated[name].combine_chunks() for name in [*group_columns, "count_all"]
    ]
    return pa.record_batch(columns, [*group_columns, "signatures"])


def _select_candidate_anchors(matches: DataFrame, set_stats: DataFrame) -> DataFrame:
    """Apply the prefix filter and count the remaining shared signatures per text and anchor."""
    holder_id = col("key").bitwiseOR(col("band").bitwiseAND(BAND_MASK))
    spare_counts = set_stats.select("key", inline("bands")).select(
        holder_id.alias("holder"), "spare"
    )
    # Signatures that tie in this ordering are skipped only if all of them fit in the spare count.
    frequency_window = Window.partitionBy("key", "holder").orderBy(
        desc_nulls_first("commonness"), "anchor"
    )
    in_prefix = F.sum("signatures").over(frequency_window) > F.min("spare").over(
        frequency_window
    )
    return (
        matches.unionByName(spare_counts, allowMissingColumns=True)
        .withColumn("key", col("holder").bitwiseAND(~BAND_MASK))
        .repartition("key")
        .withColumn("is_offered", in_prefix)
        .filter("is_offered")
        .groupBy("key", "anchor")
        .agg(F.sum("signatures").alias("signatures"))
    )


def _build_candidate_pools(
    candidate_anchors: DataFrame, set_stats: DataFrame
) -> DataFrame:
    """Return the digest and size of each text in each candidate pool.

    Texts that share a candidate anchor form a pool. Near-duplicates share many anchors, so each
    pool is reassigned to the anchor for which its own anchor text has the most signatures.
    """
    shared_anchors = candidate_anchors.groupBy("anchor").count().filter("count > 1")
    top_anchor = max_by("anchor", struct("signatures", bitwise_not("anchor")))
    anchor_to_pool = (
        candidate_anchors.groupBy("key").agg(top_anchor).toDF("anchor", "pool")
    )
    pools = shared_anchors.join(anchor_to_pool, "anchor", "left").selectExpr(
        "anchor", "coalesce(pool, anchor) AS pool"
    )
    members = (
        lookup_join(candidate_anchors, pools, ["anchor"])
        .select("key", "pool")
        .distinct()
    )
    return members.join(set_stats, "key").select("pool", "digest", "size")


def _verify_candidates(
    members: DataFrame,
    texts: DataFrame,
    scheme: Scheme,
    width: int,
    block_shingles: int,
) -> DataFrame:
    """Return each digest connected to a smaller one as `node`, with its component's `root`."""
    candidate_texts = broadcast_or_salted_join(
        texts, members.select("digest"), ["digest"], "left_semi"
    )
    texts = materialize(
        candidate_texts.select("digest", "text").distinct(), "candidates"
    )

    def find_edges(tile_assignments: DataFrame) -> DataFrame:
        return _find_edges_in_tiles(tile_assignments, texts, scheme, width)

    shingles_per_partition = total(members, col("size")) // get_shuffle_partitions(
        members
    )
    block_shingles = min(
        block_shingles, max(shingles_per_partition, MIN_BLOCK_SHINGLES)
    )
    block_counts = members.groupBy("pool").agg(
        ceil(F.sum("size") / block_shingles).alias("blocks")
    )
    large_pools = materialize(block_counts.filter("blocks > 1"), "large-pools")
    roots = connected_components(
        find_edges(_assign_blocks(lookup_join(members, large_pools, ["pool"], "left")))
    )
    if large_pools.isEmpty():
        return roots
    large_pool_members = _with_root(
        lookup_join(members, large_pools, ["pool"], "left_semi"), roots
    )
    cross_tiles = _build_cross_tiles(
        materialize(large_pool_members, "crowded"), block_shingles
    )
    return connected_components(roots.union(find_edges(cross_tiles)))


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each pool into `blocks`, replicating some texts to connect the blocks."""

    def block_id(salt: int) -> Column:
        return pmod(xxhash64("digest", lit(salt)), coalesce("blocks", lit(1)))

    second_block = when(pmod(xxhash64("digest"), lit(16)) == 0, block_id(2)).otherwise(
        block_id(1)
    )
    assigned = members.withColumn(
        "block", explode(array_distinct(array(block_id(1), second_block)))
    )
    return assigned.select("digest", xxhash64("pool", "block").alias("tile"))


def _build_cross_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles pairing each text outside a pool's largest component with the whole pool."""
    components = members.groupBy("pool", "root").agg(F.sum("size").alias("size"))
    pools = components.groupBy("pool").agg(
        F.max(struct("size", "root"))["root"].alias("core"),
        ceil(F.max("size") / block_shingles).alias("inner"),
        ceil((F.sum("size") - F.max("size")) / block_shingles).alias("outer"),
    )
    inner_blocks = col("inner")
    outer_blocks = col("outer")
    digest_hash = xxhash64("digest")
    in_core = col("root") == col("core")
    block = when(in_core, outer_blocks + pmod(digest_hash, inner_blocks)).otherwise(
        pmod(digest_hash, outer_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(in_core, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1
    )
    tile = xxhash64("pool", least("block", "other"), greatest("block", "other"))
    return (
        lookup_join(members, pools.filter(outer_blocks > 0), ["pool"])
        .select(
            "pool",
            "digest",
            block.alias("block"),
            explode(paired_blocks).alias("other"),
        )
        .select("digest", tile.alias("tile"))
    )


def _find_edges_in_tiles(
    tile_assignments: DataFrame, texts: DataFrame, scheme: Scheme, width: int
) -> DataFrame:
    """Return edges with the same connectivity as each tile's exact similarity graph."""

    def find_edges(batches: Batches) -> Batches:
        for tiles in rebatch_by_key(batches, "tile"):
            shingle_sets = concat_ragged(
                build_shingle_sets(batch["text"], width)
                for batch in rebatch_by_bytes([tiles])
            )
            rows = np.arange(len(tiles))
            roots = np.arange(len(tiles))
            for start, end in pairwise(run_offsets(tiles["tile"].to_numpy())):
                local_roots = cluster_similar_sets(
                    shingle_sets.take(rows[start:end]), scheme.threshold
                )
                roots[start:end] = start + local_roots
            edges = {"node": tiles["digest"], "root": tiles["digest"].take(roots)}
            yield pa.record_batch(edges).filter(roots != rows)

    tiles = (
        tile_assignments.join(texts, "digest")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(find_edges, "node binary, root binary")
