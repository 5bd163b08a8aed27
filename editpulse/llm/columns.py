"""Column expressions and row helpers shared by several operators."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.operators.joins import lookup_join
from editpulse.storage.scratch import materialize

_COPIES_PER_CHUNK = 4096

# By default, to_json truncates timestamps to milliseconds.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and all its elements are finite numbers."""
    # NaN sorts above all numbers. array_contains returns null if there is a null and no match.
    bounded_above = F.zeroifnull(F.array_max(vector)) < math.inf
    bounded_below = ~F.array_contains(vector, F.lit(-math.inf).cast("float"))
    return F.coalesce(bounded_above & bounded_below, F.lit(False))


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the fields of ``row``, then ``extra_cols``, which replace fields of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in field_names), *extra_cols
    )


def deduplicate_by_key(df: DataFrame, key_col: str, content_col: str) -> DataFrame:
    """Keep the row with the greatest ``content_col`` per ``key_col``, and all rows with null keys.

    Only the keys and the rows with duplicate keys are shuffled.
    """
    key_counts = df.groupBy(F.col(key_col).alias("key")).count()
    duplicate_keys = key_counts.filter("count > 1 AND key IS NOT NULL").select("key")
    if not duplicate_keys.count():
        return df
    duplicate_keys = materialize(duplicate_keys)
    keyed_df = df.select(
        pack_row(), F.col(key_col).alias("key"), F.col(content_col).alias("content")
    )
    unique_df, duplicates_df = (
        lookup_join(keyed_df, duplicate_keys, ["key"], how, spread_by=["content"])
        for how in ("left_anti", "left_semi")
    )
    deduplicated_df = duplicates_df.groupBy("key").agg(
        F.max_by("row", F.struct("content")).alias("row")
    )
    return unpack_row(unique_df.select("row").union(deduplicated_df.select("row")))


def row_digest() -> Column:
    """Return an MD5 digest of the ``row`` struct, regardless of its field types."""
    return F.md5(F.to_json("row", _MICROSECOND_TIMESTAMP_OPTIONS))


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Collapse identical rows into one, adding their ``digest`` and a ``copies`` count."""
    group_cols = [name for name in df.columns if name != "row"]
    grouped = df.groupBy(*group_cols, row_digest().alias("digest"))
    return grouped.agg(F.first("row").alias("row"), F.count("*").alias("copies"))


def expand_duplicates(collapsed_df: DataFrame) -> DataFrame:
    """Repeat each row with ``copy`` from 1 to ``copies``, splitting large counts across tasks."""
    chunk_starts = F.expr(f"explode(sequence(1L, copies, {_COPIES_PER_CHUNK}L))")
    copy_numbers = F.expr(
        f"explode(sequence(start, least(copies, start + {_COPIES_PER_CHUNK - 1})))"
    )
    chunks = (
        collapsed_df.filter("copies > 0")
        .withColumn("start", chunk_starts)
        .repartition("digest", "start")
    )
    return chunks.withColumn("copy", copy_numbers)
