"""Sharding with fixed virtual slots and a versioned slot-to-shard map.

Records are hashed into a fixed number of slots. Only per-slot byte totals are collected, and a small
map assigns each slot to a shard. Rebalancing updates that map and stores it as a new version, so
only records in reassigned slots move between shards. All per-record work runs in Spark SQL.
"""

import json
from bisect import bisect_left, insort
from dataclasses import asdict, dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    pmod,
    row_number,
    split,
    struct,
    when,
    xxhash64,
)

from carelake.storage import files
from carelake.storage.scratch import materialize

NUM_SLOTS = 8192

# Bytes a record occupies in a shard in addition to its text.
RECORD_OVERHEAD = 16


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map.

    Identical texts share a slot, so duplicates are co-located in one shard. `split_texts` holds
    the hashes of skewed texts whose duplicates would overload a shard; these are salted by doc_id.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    split_texts: list[int]

    def virtual_slot(self) -> Column:
        text_hash = col("text_hash")
        key = when(
            text_hash.isin(self.split_texts), xxhash64(text_hash, "doc_id")
        ).otherwise(text_hash)
        return pmod(key, lit(len(self.shard_of_slot))).cast("int")

    def shard(self) -> Column:
        return _literal_array_lookup(self.shard_of_slot, self.virtual_slot()).cast(
            "int"
        )


class SlotMapStore:
    """Stores immutable slot map versions as small files in a shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def versions(self) -> list[int]:
        names = files.list_folder(self._spark, self._folder)
        return sorted(
            int(name.removesuffix(".done")) for name in names if name.endswith(".done")
        )

    def read(self, version: int) -> SlotMap:
        return SlotMap(
            **json.loads(files.read_text(self._spark, f"{self._folder}/{version}.json"))
        )

    def latest(self) -> SlotMap | None:
        versions = self.versions()
        return self.read(versions[-1]) if versions else None

    def add(self, slot_map: SlotMap) -> None:
        path = f"{self._folder}/{slot_map.version}"
        files.write_text(self._spark, f"{path}.json", json.dumps(asdict(slot_map)))
        files.write_text(self._spark, f"{path}.done")


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    map_folder: str,
    slots: int = NUM_SLOTS,
    tolerance: float = 0.005,
) -> DataFrame:
    """Assign each row to a shard, balancing the shards by size in bytes.

    The first call stores version 1 of a map with `slots` slots in `map_folder`. Later calls
    reuse the latest version, and store a new one if the number of shards has changed or
    shards differ by more than `tolerance` times their mean size. Returns doc_id, size, text_crc32,
    virtual_slot, shard, `position` within the shard (contiguous from 0) and map_version.

    Null text is treated as empty, and texts are never split, regardless of length. Null ids are
    kept, and duplicate rows get distinct positions in the same shard. Other columns are ignored,
    and empty input returns no rows.
    """
    store = SlotMapStore(docs.sparkSession, map_folder)
    previous_map = store.latest()
    slots = len(previous_map.shard_of_slot) if previous_map else slots
    if not 1 <= num_shards <= slots:
        raise ValueError(f"{slots} slots serve 1 to {slots} shards, not {num_shards}.")
    records = materialize(_select_record_metadata(docs), "records")
    slot_map = previous_map or SlotMap(0, 0, [-1] * slots, [])
    slot_map = replace(
        slot_map, shards=num_shards, split_texts=_find_skewed_texts(records, num_shards)
    )
    records = records.withColumn("virtual_slot", slot_map.virtual_slot())

    bytes_by_slot = dict(records.groupBy("virtual_slot").sum("size").collect())
    slot_sizes = [bytes_by_slot.get(slot, 0) for slot in range(slots)]
    assignments = rebalance_slots(
        slot_map.shard_of_slot, slot_sizes, num_shards, tolerance
    )
    slot_map = replace(slot_map, shard_of_slot=assignments)
    if slot_map != previous_map:
        slot_map = replace(slot_map, version=slot_map.version + 1)
        store.add(slot_map)
    sharded = records.withColumn("shard", slot_map.shard())
    return _add_shard_row_numbers(sharded, num_shards, slots).withColumn(
        "map_version", lit(slot_map.version)
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write full rows to a new Parquet table partitioned by shard, replacing any `shard` column."""
    rows = docs.drop("shard").select(
        struct("*").alias("row"), col("doc_id").cast("long"), _text_hash()
    )
    rows = rows.select("row.*", slot_map.shard().alias("shard"))
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def rebalance_slots(
    shard_of_slot: list[int], slot_sizes: list[int], num_shards: int, tolerance: float
) -> list[int]:
    """Return a rebalanced slot-to-shard map, moving slots only as needed.

    Slots without a valid shard are assigned, largest first, to the least loaded shard. Then the
    most loaded shard with an eligible slot repeatedly moves its largest one to the least loaded
    shard. A slot is eligible if moving it takes neither shard past the mean load.
    """
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(num_shards)]
    loads = [0] * num_shards
    mean_load = sum(slot_sizes) // num_shards
    assignments = list(shard_of_slot)

    def assign_slot(slot: int, shard: int) -> None:
        assignments[slot] = shard
        loads[shard] += slot_sizes[slot]
        if slot_sizes[slot]:
            insort(slots_by_shard[shard], (slot_sizes[slot], slot))

    def try_move_slot() -> bool:
        least_loaded, *others = sorted(range(num_shards), key=loads.__getitem__)
        for shard in reversed(others):
            max_size = min(loads[shard] - mean_load, mean_load - loads[least_loaded])
            num_eligible = bisect_left(slots_by_shard[shard], (max_size + 1,))
            if (
                num_eligible
                and loads[shard] - loads[least_loaded] > tolerance * mean_load
            ):
                size, slot = slots_by_shard[shard].pop(num_eligible - 1)
                loads[shard] -= size
                assign_slot(slot, least_loaded)
                return True
        return False

    unassigned_slots = []
    for slot, shard in enumerate(shard_of_slot):
        if 0 <= shard < num_shards:
            assign_slot(slot, shard)
        else:
            unassigned_slots.append(slot)
    for slot in sorted(unassigned_slots, key=lambda slot: -slot_sizes[slot]):
        assign_slot(
            slot, loads.index(min(loads)) if slot_sizes[slot] else slot % num_shards
        )
    while try_move_slot():
        pass
    return assignments


def _text_as_utf8() -> Column:
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def _text_hash() -> Column:
    return xxhash64(_text_as_utf8()).alias("text_hash")


def _select_record_metadata(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"),
        (octet_length(_text_as_utf8()).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(_text_as_utf8()).alias("text_crc32"),
        _text_hash(),
    )


def _find_skewed_texts(records: DataFrame, num_shards: int) -> list[int]:
    """Return the hashes of duplicated texts that exceed one shard's share of bytes or rows.

    The result always has fewer than 2 * `num_shards` entries.
    """
    aggregates = F.sum("size").alias("size"), count("*").alias("rows")
    total_size, total_rows = records.agg(*aggregates).first()
    is_oversized = (col("size") > (total_size or 0) // num_shards) | (
        col("rows") > total_rows // num_shards
    )
    skewed_texts = (
        records.groupBy("text_hash")
        .agg(*aggregates)
        .filter(is_oversized & (col("rows") > 1))
    )
    return sorted(row.text_hash for row in skewed_texts.collect())


def _literal_array_lookup(values: list[int], index: Column) -> Column:
    """Look up `index` in `values`, which Spark constant-folds into a single array literal."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")[index]


def _add_shard_row_numbers(
    records: DataFrame, num_shards: int, num_stripes: int
) -> DataFrame:
    """Number each shard's records in hash order, which spreads duplicate texts apart.

    Records are sorted in evenly sized stripes, so no task gets a whole shard or duplicate group.
    """
    stripes_per_shard = num_stripes // num_shards
    sort_key = xxhash64("doc_id", "text_hash")
    stripe = (
        col("shard") * stripes_per_shard + pmod(sort_key, lit(stripes_per_shard))
    ).cast("int")
    counts = dict(records.groupBy(stripe).count().collect())
    offsets = []
    for first_stripe in range(0, num_shards * stripes_per_shard, stripes_per_shard):
        sizes = (
            counts.get(i, 0)
            for i in range(first_stripe, first_stripe + stripes_per_shard - 1)
        )
        offsets += accumulate(sizes, initial=0)
    stripe_position = (
        row_number().over(Window.partitionBy(stripe).orderBy(sort_key, "doc_id")) - 1
    )
    return records.withColumn(
        "position", _literal_array_lookup(offsets, stripe) + stripe_position
    ).drop("text_hash")
