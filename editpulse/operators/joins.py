"""Skew-aware joins that broadcast based on measured size and salt hot keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from editpulse.storage.scratch import checkpoint

BROADCAST_BYTES = 64 * 2**20

# Target number of rows per salt bucket of a hot key.
ROWS_PER_SALT = 500_000

# The hot key table is broadcast up to this size, and shuffled beyond it.
HOT_KEY_BYTES = 16 * 2**20

# Maximum number of range predicates pushed down to a scan to cover a set of ids.
SCAN_RANGES = 64

_WORD_BYTES = 8
_FILTERING_JOINS = ("left_semi", "left_anti")


def _get_fixed_size_bytes(kind: DataType) -> int | None:
    """Return the size in bytes of a fixed-width type, or None for a variable-width type."""
    if isinstance(kind, StructType):
        sizes = [_get_fixed_size_bytes(field.dataType) for field in kind]
        return None if None in sizes else sum(sizes, _WORD_BYTES)
    return (
        None
        if isinstance(kind, (StringType, BinaryType, ArrayType, MapType))
        else _WORD_BYTES
    )


def _value_bytes(value: Column, kind: DataType) -> Column:
    if fixed_bytes := _get_fixed_size_bytes(kind):
        return F.lit(fixed_bytes)
    if isinstance(kind, StructType):
        payload_bytes = sum(
            _value_bytes(value[field.name], field.dataType) for field in kind
        )
    elif not isinstance(kind, ArrayType):
        payload_bytes = F.octet_length(value)
    elif fixed_bytes := _get_fixed_size_bytes(kind.elementType):
        payload_bytes = F.array_size(value) * (fixed_bytes + _WORD_BYTES)
    else:
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, item: acc + _value_bytes(item, kind.elementType),
        )
    return F.coalesce(payload_bytes, F.lit(0)) + 2 * _WORD_BYTES


def measure_bytes(rows: DataFrame) -> int:
    """Measure the in-memory size of ``rows``. Triggers a Spark job; maps are not supported."""
    if fixed_bytes := _get_fixed_size_bytes(rows.schema):
        return rows.count() * fixed_bytes
    return (
        rows.agg(F.sum(_value_bytes(F.struct(*rows.columns), rows.schema))).first()[0]
        or 0
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, keeping one copy of each join key.

    With ``null_safe``, null keys match each other. ``condition`` is an additional join predicate.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    join_condition = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
        )
    )
    if condition is not None:
        join_condition &= condition
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


@dataclass(frozen=True)
class SkewJoiner:
    """Join a large, possibly skewed fact table to smaller lookup tables on the keys ``on``.

    A lookup is broadcast if it fits ``BROADCAST_BYTES``. Otherwise the fact rows of each hot key
    are salted with a hash of ``spread_by``, and only those keys' lookup rows are replicated.
    Unlike a random salt, the hash sends a row to the same partition when a task is retried.

    With ``reused``, as in a loop, the facts are shuffled once and persisted until :meth:`release`.
    """

    rows: DataFrame
    on: Sequence[str]
    spread_by: Sequence[Column | str]
    reused: bool = False

    def join(
        self,
        lookup: DataFrame,
        how: str,
        lookup_bytes: int | None = None,
        **join_options,
    ) -> DataFrame:
        """Join to ``lookup``, measuring its size if not given. Accepts :func:`join_on` options."""
        if lookup_bytes is None:
            lookup_bytes = measure_bytes(lookup)
        if lookup_bytes <= BROADCAST_BYTES:
            return join_on(self.rows, F.broadcast(lookup), self.on, how, **join_options)

        if how in _FILTERING_JOINS:
            lookup = lookup.distinct()
        exploded_salts = F.expr("explode(sequence(0, _salts - 1))")
        with_salt_counts = self._with_salt_counts(lookup, spread=F.lit(0))
        replicated_lookup = with_salt_counts.withColumn("_salt", exploded_salts).drop(
            "_salts"
        )
        keys = [*self.on, "_salt"]
        return join_on(
            self._salted, replicated_lookup.hint("merge"), keys, how, **join_options
        ).drop("_salt")

    def release(self) -> None:
        if "_salted" in vars(self):
            self._salted.unpersist()

    @cached_property
    def _salted(self) -> DataFrame:
        salt_hash = F.hash(*self.spread_by)
        with_salt_counts = self._with_salt_counts(self.rows, salt_hash)
        salted = with_salt_counts.withColumn("_salt", F.pmod(salt_hash, "_salts")).drop(
            "_salts"
        )
        if not self.reused:
            return salted
        keys = [*self.on, "_salt"]
        return salted.repartition(*keys).sortWithinPartitions(*keys).persist()

    def _with_salt_counts(self, rows: DataFrame, spread: Column) -> DataFrame:
        """Add ``_salts``, the number of salt buckets for each row's key."""
        hot_keys, size_bytes = self._hot_keys
        if size_bytes <= HOT_KEY_BYTES:
            joined = join_on(
                rows, F.broadcast(hot_keys), self.on, "left", null_safe=True
            )
        else:
            # This join is skewed on the same hot keys, so salt all rows with a fixed bucket count.
            max_salts, total_salts = hot_keys.agg(
                F.max("_salts"), F.sum("_salts")
            ).first()
            num_buckets = _compute_salt_bucket_count(
                max_salts or 1, total_salts or 1, get_shuffle_partitions(rows)
            )
            replicated_keys = hot_keys.withColumn(
                "_lane", F.expr(f"explode(sequence(0, {num_buckets - 1}))")
            )
            salted = rows.withColumn("_lane", F.pmod(spread, F.lit(num_buckets)))
            keys = [*self.on, "_lane"]
            joined = join_on(
                salted, replicated_keys, keys, "left", null_safe=True
            ).drop("_lane")
        return joined.fillna({"_salts": 1})

    @cached_property
    def _hot_keys(self) -> tuple[DataFrame, int]:
        """The keys that need more than one salt bucket, and the size of that table in bytes."""
        salt_count = F.ceil(F.count("*") / ROWS_PER_SALT).cast("int").alias("_salts")
        hot_keys = checkpoint(
            self.rows.groupBy(*self.on).agg(salt_count).filter(F.col("_salts") > 1)
        )
        return hot_keys, measure_bytes(hot_keys)


def _compute_salt_bucket_count(
    max_salts: int, total_salts: int, num_partitions: int
) -> int:
    """Return the bucket count that limits the hottest key's buckets to average partition size."""
    return min(max_salts, math.ceil(num_partitions * max_salts / total_salts))


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[Column | str],
    lookup_bytes: int | None = None,
    **join_options,
) -> DataFrame:
    """Join a large, possibly skewed table to a smaller one; see :class:`SkewJoiner`."""
    return SkewJoiner(facts, on, spread_by).join(
        lookup, how, lookup_bytes, **join_options
    )


def build_id_range_filter(ids: DataFrame) -> tuple[Column, int]:
    """Return a predicate that covers all the given integer ids, and the id count.

    The predicate is an OR of id ranges. A Parquet scan checks these against its statistics and
    skips the row groups and pages between the ranges.
    """
    [key] = ids.columns
    min_id, max_id, id_count, null_count = ids.selectExpr(
        f"min({key})", f"max({key})", "count(*)", f"count_if({key} IS NULL)"
    ).first()
    predicates = [f"{key} IS NULL"] if null_count else ["false"]
    if min_id is not None:
        bucket = F.expr(f"{key} div {(max_id - min_id) // (SCAN_RANGES - 1) + 1}")
        ranges = ids.dropna().groupBy(bucket).agg(F.min(key), F.max(key)).collect()
        predicates += [
            f"({key} >= {first} AND {key} <= {last})"
            for _, first, last in sorted(ranges)
        ]
    return F.expr(" OR ".join(predicates)), id_count


def prefilter(
    facts: DataFrame, ids: DataFrame, *, clustered: bool = False
) -> DataFrame:
    """Semi-join facts to integer ids before a shuffle, if the ids are small enough to broadcast.

    For ``clustered`` ids, such as those of recent uploads, a range filter is also pushed down to
    the scan regardless of the id count.
    """
    in_range, id_count = (
        build_id_range_filter(ids) if clustered else (F.lit(True), ids.count())
    )
    if id_count * _get_fixed_size_bytes(ids.schema) > BROADCAST_BYTES:
        return facts.filter(in_range)
    return join_on(facts.filter(in_range), F.broadcast(ids), ids.columns, "left_semi")
