"""Count the items shared by each pair of owners, without generating a row per pair and item.

With X as the item-by-owner incidence matrix, the co-occurrence counts are X'X. That product is a
sum over blocks of items, so each task multiplies its own blocks and emits only the non-zero sums.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A block is halved until it has at most this many owners, which bounds the size of its matrices.
_BLOCK_OWNERS = 512


def _count_block_overlaps(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    owners, col_indices = np.unique(
        block["owners"].flatten().to_numpy(), return_inverse=True
    )
    if len(owners) > _BLOCK_OWNERS and block.num_rows > 1:
        yield from _count_block_overlaps(block[: block.num_rows // 2])
        yield from _count_block_overlaps(block[block.num_rows // 2 :])
        return
    row_indices = np.repeat(
        np.arange(block.num_rows), pc.list_value_length(block["owners"]).to_numpy()
    )
    incidence = np.zeros((block.num_rows, len(owners)))
    incidence[row_indices, col_indices] = 1
    weighted = incidence * block["count"].to_numpy()[:, None]
    for start in range(0, len(owners), _BLOCK_OWNERS):
        overlaps = np.triu(
            incidence[:, start : start + _BLOCK_OWNERS].T @ weighted, start + 1
        )
        first, second = np.nonzero(overlaps)
        arrays = [
            owners[start + first],
            owners[second],
            overlaps[first, second].astype(np.int64),
        ]
        yield pa.record_batch(arrays, names=["first", "second", "shared"])


def _count_partition_overlaps(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        yield from _count_block_overlaps(block)


def count_shared_items(df: DataFrame, owner_col: str, item_col: str) -> DataFrame:
    """Count the ``shared`` items for each pair of integer owner ids, ``first`` < ``second``.

    Scales to any number of items, but assumes few enough owners to output all their pairs.
    """
    owners_by_item = df.groupBy(item_col).agg(
        F.sort_array(F.collect_set(F.col(owner_col).cast("bigint"))).alias("owners")
    )
    owner_set_counts = (
        owners_by_item.filter(F.size("owners") > 1).groupBy("owners").count()
    )
    partial_counts = owner_set_counts.mapInArrow(
        _count_partition_overlaps, "first bigint, second bigint, shared bigint"
    )
    return partial_counts.groupBy("first", "second").agg(
        F.sum("shared").alias("shared")
    )
