"""Shared similarity join helpers: deduplication, tiling of skewed lists and component labeling."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.operators.joins import lookup_join, get_shuffle_partitions
from editpulse.storage.scratch import materialize

# Takes a posting list's key, its rows in one tile, and masks for the tile's left and right chunks.
TileJoin = Callable[[int, pa.Table, np.ndarray, np.ndarray], pa.Table]


def deduplicate_by_fingerprint(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per ``fingerprint`` and a mapping from each ``id`` to its ``representative``.

    A representative has its group's minimum id, and the group size as ``copies``. With map-side
    partial aggregation, no task receives more than one row of a large group per partition.
    """
    value_cols = [name for name in df.columns if name not in ("id", "fingerprint")]
    distinct = materialize(
        df.groupBy("fingerprint").agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in value_cols),
        )
    )
    duplicate_groups = distinct.filter("copies > 1").selectExpr(
        "fingerprint", "id AS original"
    )
    members = lookup_join(
        df.select("id", "fingerprint"),
        duplicate_groups,
        ["fingerprint"],
        "left",
        spread_by=["id"],
    ).selectExpr("id", "coalesce(original, id) AS representative")
    return distinct.drop("fingerprint"), members


def with_chunks(entries: DataFrame, chunk_fraction: Column) -> DataFrame:
    """Hash-partition each ``list`` into ``chunks``; an entry fills ``chunk_fraction`` of a chunk.

    Single-entry lists cannot produce a pair and are dropped.
    """
    list_stats = entries.groupBy("list").agg(
        F.count("*").alias("entries"), F.sum(chunk_fraction).alias("load")
    )
    chunk_counts = materialize(
        list_stats.filter("entries > 1").selectExpr("list", "int(ceil(load)) AS chunks")
    )
    joined = lookup_join(entries, chunk_counts, ["list"], spread_by=["id"])
    return joined.withColumn("chunk", assign_chunk("chunks"))


def assign_chunk(num_chunks_col: str) -> Column:
    return F.pmod(F.xxhash64("list", "id"), num_chunks_col).cast("int")


def all_chunk_ids() -> Column:
    return F.expr("sequence(0, chunks - 1)")


def join_tiles(
    entries: DataFrame, partners: Column, join_fn: TileJoin, schema: str
) -> DataFrame:
    """Apply ``join_fn`` to each tile: a ``chunk`` of a ``list`` paired with one of its ``partners``.

    ``partners`` must be symmetric. A task holds two chunks at a time, regardless of list length.
    """

    def join_tile(key: tuple, rows: pa.Table) -> pa.Table:
        list_key, left, right = (part.as_py() for part in key)
        chunk_ids = rows["chunk"].to_numpy()
        return join_fn(list_key, rows, chunk_ids == left, chunk_ids == right)

    tile_cols = {
        "left": F.least("chunk", "partner"),
        "right": F.greatest("chunk", "partner"),
    }
    tiles = entries.withColumn("partner", F.explode(partners)).withColumns(tile_cols)
    # Tiles are compute-heavy for their size, so prevent Spark from coalescing their partitions.
    repartitioned = tiles.repartition(
        get_shuffle_partitions(entries), "list", *tile_cols
    )
    return repartitioned.groupBy("list", *tile_cols).applyInArrow(join_tile, schema)


def unite(roots: np.ndarray, row: int, partners: np.ndarray) -> None:
    """Merge the components of ``row`` and its ``partners`` in place, under their minimum root."""
    affected_roots = np.append(roots[partners], roots[row])
    min_root = affected_roots.min()
    if min_root != affected_roots.max():
        roots[np.isin(roots, affected_roots[affected_roots != min_root])] = min_root


def with_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component_id`` of each member's representative."""
    lookup = components.toDF("representative", "component")
    joined = lookup_join(members, lookup, ["representative"], "left", spread_by=["id"])
    return joined.withColumn("component_id", F.coalesce("component", "representative"))
