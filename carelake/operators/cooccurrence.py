"""Item co-occurrence counts, computed as the Gram matrix of the basket-by-item matrix.

Each task pre-aggregates its baskets into the item-by-item matrix, and only that is shuffled.
Small baskets are exploded into item pairs. The pair count is quadratic in basket size, so
large baskets use dense block multiplication instead. Both paths are exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode_outer, size

# Minimum basket size for dense multiplication.
DENSE_THRESHOLD = 64

# Baskets per dense block and matrix rows per multiplication. Bounds a task's working memory.
BLOCK_SIZE = 128


def count_cooccurrences(
    baskets: DataFrame, dense_threshold: int = DENSE_THRESHOLD
) -> DataFrame:
    """Return co-occurring pairs with `item_a` <= `item_b` and their basket count in `together`.

    `baskets` has sorted, distinct strings in `items`, and each row represents `copies` baskets.
    """
    is_large = size("items") >= dense_threshold
    cells = _sparse_cells(baskets.filter(~is_large)).union(
        _dense_cells(baskets.filter(is_large))
    )
    return cells.groupBy("item_a", "item_b").agg(F.sum("copies").alias("together"))


def _sparse_cells(baskets: DataFrame) -> DataFrame:
    return baskets.select(
        "*", posexplode_outer("items").alias("place", "item_a")
    ).selectExpr(
        "item_a", "explode(slice(items, place + 1, size(items))) AS item_b", "copies"
    )


def _dense_cells(baskets: DataFrame) -> DataFrame:
    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch.slice(i, BLOCK_SIZE)
            for batch in batches
            for i in range(0, len(batch), BLOCK_SIZE)
        )
        for block in blocks:
            flat_items = pc.list_flatten(block["items"])
            items = flat_items.unique().sort()
            basket_indices = np.repeat(
                np.arange(len(block)), pc.list_value_length(block["items"])
            )
            incidence = np.zeros((len(items), len(block)))
            incidence[pc.index_in(flat_items, items).to_numpy(), basket_indices] = 1
            weighted = incidence * block["copies"].to_numpy()
            for start in range(0, len(items), BLOCK_SIZE):
                counts = np.triu(
                    weighted[start : start + BLOCK_SIZE] @ incidence[start:].T
                ).astype(np.int64)
                rows, columns = counts.nonzero()
                yield pa.record_batch(
                    {
                        "item_a": items.take(start + rows),
                        "item_b": items.take(start + columns),
                        "copies": counts[rows, columns],
                    }
                )

    return baskets.select("items", "copies").mapInArrow(
        multiply_blocks, "item_a string, item_b string, copies bigint"
    )
