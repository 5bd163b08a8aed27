"""Size-bounded sharding with extendible hashing, using only native Spark expressions.

A bucket holds the rows that share a hash prefix. Its id is that prefix preceded by a 1 bit, so
bucket 1 holds all rows and bucket n splits into 2n and 2n + 1. Only oversized buckets split: when
a corpus grows, all other shards keep their id and their rows.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.functions.numbers import sum_columns
from editpulse.llm.columns import (
    collapse_duplicates,
    row_digest,
    expand_duplicates,
    unpack_row,
    pack_row,
)
from editpulse.operators.joins import lookup_join
from editpulse.storage.location import Location
from editpulse.storage.scratch import materialize

SHARD_BYTES = 64 * 2**20

# Per-row overhead in addition to the text: the id and the length.
ROW_OVERHEAD_BYTES = 16

HASH_BITS = 62

# The directory is multi-level so that a few deep buckets do not double its size. Each level after
# the first uses this many additional hash bits.
_LEVEL_BITS = 8


def _bucket_hash(*columns: Column | str) -> Column:
    """Hash the columns to a bucket id at the maximum depth."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS) + 2**HASH_BITS


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("hash", HASH_BITS - depth)


def _aggregate_sizes_by_hash(df: DataFrame) -> DataFrame:
    return materialize(
        df.groupBy("hash").agg(*sum_columns("n_bytes"), F.count("*").alias("n_rows"))
    )


def _rehash_skewed_keys(df: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Split skewed keys by rehashing their rows on content digest and duplicate index."""
    unskewed, skewed = (
        lookup_join(df, skewed_keys, ["hash"], how, spread_by=[row_digest()])
        for how in ("left_anti", "left_semi")
    )
    rehashed = expand_duplicates(collapse_duplicates(skewed)).withColumn(
        "hash", _bucket_hash("digest", "copy")
    )
    return unskewed.select("row", "hash", "n_bytes").union(
        rehashed.select("row", "hash", "n_bytes")
    )


def _build_directory_levels(
    hash_sizes: DataFrame, limit: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the depth and the ``slot``-to-``bucket`` lookup table of each directory level.

    A slot maps to its shallowest ancestor bucket that fits within ``limit``. Slots with a null
    bucket are resolved in a later level.
    """
    total_bytes = hash_sizes.agg(F.sum("n_bytes")).first()[0] or 0
    depth = 0
    bits = min((total_bytes // limit).bit_length() + 2, HASH_BITS)
    while True:
        depth += bits
        hash_sizes = hash_sizes.withColumn("slot", _hash_prefix(depth))
        slot_sizes = hash_sizes.groupBy("slot").agg(*sum_columns("n_bytes", "n_rows"))
        ancestors_expr = (
            f"explode(transform(sequence(0, {bits}), up -> shiftright(slot, up)))"
        )
        ancestors = materialize(slot_sizes).withColumn("bucket", F.expr(ancestors_expr))
        bucket_sizes = ancestors.groupBy("bucket").agg(
            *sum_columns("n_bytes", "n_rows")
        )
        final_buckets = bucket_sizes.filter(
            f"n_bytes <= {limit} OR n_rows = 1 OR bucket >= {2**HASH_BITS}"
        )
        final_lookup = final_buckets.selectExpr("bucket", "bucket AS final")
        joined = lookup_join(
            ancestors, final_lookup, ["bucket"], "left", spread_by=["slot"]
        )
        level = materialize(joined.groupBy("slot").agg(F.min("final").alias("bucket")))
        yield depth, level

        oversized = level.filter("bucket IS NULL").select("slot")
        if oversized.isEmpty():
            return
        pending = lookup_join(
            hash_sizes, oversized, ["slot"], "left_semi", spread_by=["hash"]
        )
        hash_sizes = materialize(pending)
        bits = min(_LEVEL_BITS, HASH_BITS - depth)


def assign_shards(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    limit: int = SHARD_BYTES,
) -> DataFrame:
    """Add each row's ``shard``, the shard's binary hash ``prefix``, and the row size ``n_bytes``.

    Row size is ``ROW_OVERHEAD_BYTES`` plus the UTF-8 length of the text; null text counts as empty.
    No shard exceeds ``limit``, except that a single oversized row gets its own shard.

    Rows with the same ``key``, including null, are co-located if they fit in one shard. Otherwise
    they are split across shards, even if they are exact duplicates. The three columns overwrite
    existing columns of the same name, and empty input produces no shards. Only hashes and sizes
    are shuffled as long as the directory is small enough to broadcast.
    """
    if limit < 1:
        raise ValueError("limit must be positive")
    row_size = F.zeroifnull(F.octet_length(text)).cast("long") + ROW_OVERHEAD_BYTES
    df = docs.select(
        pack_row(), _bucket_hash(key).alias("hash"), row_size.alias("n_bytes")
    )
    hash_sizes = _aggregate_sizes_by_hash(df)
    skewed_keys = hash_sizes.filter(f"n_bytes > {limit} AND n_rows > 1").select("hash")
    if not skewed_keys.isEmpty():
        df = _rehash_skewed_keys(df, skewed_keys)
        hash_sizes = _aggregate_sizes_by_hash(df)

    df = df.withColumn("shard", F.lit(None).cast("long"))
    for depth, level in _build_directory_levels(hash_sizes, limit):
        with_slot = df.withColumn("slot", _hash_prefix(depth))
        with_bucket = lookup_join(
            with_slot, level, ["slot"], "left", spread_by=["hash"]
        )
        df = with_bucket.withColumn("shard", F.coalesce("shard", "bucket")).drop(
            "bucket"
        )
    with_prefix = df.withColumn("prefix", F.expr("substr(bin(shard), 2)"))
    return unpack_row(with_prefix, "shard", "prefix", "n_bytes")


def write_shards(sharded_docs: DataFrame, output_dir: Location) -> DataFrame:
    """Write one Parquet file per shard under ``shards`` and a manifest under ``directory``.

    Returns the rows read back from storage. Fails if ``output_dir`` already contains shards, since
    a training run may be reading them.
    """
    shards_path = str(output_dir / "shards")
    sharded_docs.repartition("shard").write.parquet(
        shards_path, partitionBy="shard", compression="zstd"
    )
    written = sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        shards_path
    )
    manifest = written.groupBy("prefix", "shard").agg(
        F.count("*").alias("n_rows"), *sum_columns("n_bytes")
    )
    manifest.write.parquet(str(output_dir / "directory"))
    return written
