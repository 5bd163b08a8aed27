"""Tests for shard assignment against a recursive bucket-splitting reference."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from editpulse.llm import queries
from editpulse.llm.sharding import ROW_OVERHEAD_BYTES, assign_shards
from tests import brute_force
from tests.compare import physical_plan, collect_records
from tests.llm.corpus import DOCS_SCHEMA, read_rows
from tests.tables import create_dataframe


def split(rows: list[dict], limit: int, prefix: str = "") -> dict[int, str]:
    if len(rows) < 2 or sum(row["n_bytes"] for row in rows) <= limit:
        return {row["doc_id"]: prefix for row in rows}
    left, right = (
        split(
            [row for row in rows if row["bits"].startswith(prefix + bit)],
            limit,
            prefix + bit,
        )
        for bit in "01"
    )
    return left | right


def test_splits_only_oversized_buckets(spark, as_if_large):
    rng = random.Random(1)
    rows = [(id, "é" * int(rng.paretovariate(1) * 10)) for id in range(2000)]
    sharded_df = assign_shards(create_dataframe(spark, rows, DOCS_SCHEMA), limit=4000)
    assert "Python" not in physical_plan(sharded_df)
    actual = collect_records(
        sharded_df.withColumn("bits", F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0"))
    )
    assert sorted((row["doc_id"], row["text"]) for row in actual) == rows
    assert all(
        row["n_bytes"] == 2 * len(row["text"]) + ROW_OVERHEAD_BYTES for row in actual
    )
    assert all(row["shard"] == int("1" + row["prefix"], 2) for row in actual)
    assert {row["doc_id"]: row["prefix"] for row in actual} == split(actual, 4000)


def test_skewed_keys_and_edge_case_rows_are_split_to_size_limit(spark):
    rows = (
        [(1, "copy")] * 5000
        + [(None, str(n)) for n in range(500)]
        + [(2, None), (2, "")]
    )
    rows += [(3, "long " * 1_000_000)]
    docs_df = create_dataframe(
        spark,
        [(*row, 7, "clash") for row in rows],
        f"{DOCS_SCHEMA}, hash int, shard string",
    )
    actual = collect_records(assign_shards(docs_df, limit=2000))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert {row["hash"] for row in actual} == {7}
    for shard in brute_force.group_rows(actual, "shard").values():
        assert sum(row["n_bytes"] for row in shard) <= 2000 or len(shard) == 1
    assert len({row["shard"] for row in actual if row["doc_id"] == 2}) == 1


def test_writes_one_file_per_shard_and_rejects_overwrite(spark, samples, tmp_path):
    limit = 50_000
    result_df = queries.document_shards(
        spark, str(samples / "sf0.001"), str(tmp_path), limit
    )
    with pytest.raises(AnalysisException, match="already exists"):
        queries.document_shards(spark, str(samples / "sf0.001"), str(tmp_path))
    directory = pq.read_table(tmp_path / "directory").to_pylist()
    assert len(directory) == len(list(tmp_path.glob("shards/shard=*"))) > 4
    texts = []
    for entry in directory:
        [file] = tmp_path.glob(f"shards/shard={entry['shard']}/part-*")
        shard_texts = pq.ParquetFile(file).read()["text"].to_pylist()
        assert (
            sum(len(text.encode()) + ROW_OVERHEAD_BYTES for text in shard_texts)
            == entry["n_bytes"]
            <= limit
        )
        texts += shard_texts
    assert sorted(texts) == sorted(
        x["text"] for x in read_rows(samples / "sf0.001", "documents")
    )
    assert result_df.count() == len(texts)
