"""Label contiguous tile regions using 8-connectivity (diagonal neighbours are connected).

The grid is partitioned into square blocks that fit in one task even when fully populated. Each task
labels its local components (patches), and only the edges between patches are passed to the
distributed connected components algorithm.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.operators.graphs import connected_components
from editpulse.operators.joins import lookup_join
from editpulse.storage.scratch import materialize

BLOCK_TILES = 256

# Tile ids are encoded as x * _STRIDE + y, so each neighbour is at a fixed id offset.
_STRIDE = 2**32
_FORWARD_NEIGHBOUR_OFFSETS = (1, _STRIDE - 1, _STRIDE, _STRIDE + 1)


def _label_block_components(block: pa.Table) -> pa.Table:
    """Label each tile with the minimum tile id of its connected component within the block."""
    block = block.select(["tile", "at_home"]).sort_by("tile")
    tiles = block["tile"].to_numpy()
    neighbours = tiles[:, None] + _FORWARD_NEIGHBOUR_OFFSETS
    indices = np.searchsorted(tiles, neighbours).clip(max=len(tiles) - 1)
    src, direction = np.nonzero(tiles[indices] == neighbours)
    dst = indices[src, direction]

    root = np.arange(len(tiles))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return block.append_column("patch", pa.array(tiles[root]))


def label_regions(tiles: DataFrame) -> DataFrame:
    """Add a ``region`` id shared by connected tiles. Input ``x``, ``y`` pairs must be distinct."""

    def explode_blocks(axis: str) -> Column:
        # Replicate tiles on the west or north boundary into the adjacent block to link the blocks.
        own, adjacent = (
            F.floor((F.col(axis) - offset) / BLOCK_TILES) for offset in (0, 1)
        )
        return F.posexplode(F.array_distinct(F.array(own, adjacent))).alias(
            f"visit_{axis}", f"block_{axis}"
        )

    block_tiles = tiles.select("x", "y", explode_blocks("x")).select(
        "*", explode_blocks("y")
    )
    block_tiles = block_tiles.selectExpr(
        "block_x",
        "block_y",
        f"x * {_STRIDE}L + y AS tile",
        "visit_x + visit_y = 0 AS at_home",
    )
    labelled = materialize(
        block_tiles.groupBy("block_x", "block_y").applyInArrow(
            _label_block_components, "tile bigint, at_home boolean, patch bigint"
        )
    )

    originals = labelled.filter("at_home")
    replicas = labelled.filter("NOT at_home").select(
        "tile", F.col("patch").alias("visited")
    )
    edges = originals.join(replicas, "tile").select("patch", "visited")
    components = connected_components(edges).toDF("patch", "region")
    joined = lookup_join(originals, components, ["patch"], "left", spread_by=["tile"])
    return joined.selectExpr(
        f"int(tile DIV {_STRIDE}) AS x",
        f"int(tile % {_STRIDE}) AS y",
        "coalesce(region, patch) AS region",
    )
