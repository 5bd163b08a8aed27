"""Scoring with language models that are too large to broadcast.

Texts are packed into blocks within their partitions. Each block looks up its distinct keys once
and is scored with the resulting subset of the model. A frequent word therefore costs one lookup
per block, so neither duplicates nor common phrases cause skew. Most rare bigrams need no lookup,
since a Bloom filter shows that they are not in the model.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.llm.batches import (
    flatten_lists,
    get_list_lengths,
    build_list_array,
    pack_by_bucket,
    release_memory,
    find_run_starts,
    decode_strings,
    iter_row_slices,
)
from editpulse.llm.kneser_ney import (
    LEVELS,
    LikelihoodRatios,
    InMemoryRatios,
    keys_by_level,
    codes_to_bigrams,
    ratios_by_key,
    encode_words,
)
from editpulse.operators.joins import get_shuffle_partitions
from editpulse.storage.scratch import materialize

# A block is flushed once it reaches this many words. A single longer text is never split.
BLOCK_WORDS = 2**21

# The model is hashed into buckets of about this many ratios.
BUCKET_RATIOS = 2**15

# Buckets are replicated so that each replica serves lookups for about this many words.
REPLICA_WORDS = 2**23

# The Bloom filter is sent to every task, so it is capped at 32 MB. Saturation only adds lookups.
FILTER_BITS_PER_RATIO, FILTER_BITS = 64, 2**28

# Takes a model, bigrams and the row index of each bigram's text; returns a list of scores per text.
Scorer = Callable[[InMemoryRatios, np.ndarray, np.ndarray], pa.ListArray]

_BLOCK_SCHEMA = "digests array<binary>, lengths array<long>, words long, vocabulary binary, ranks binary"
_PACKED_COLUMNS = ("words", "vocabulary", "ranks")
_REQUEST_SCHEMA = "bucket int, keys array<long>, level string, block long"
_RESPONSE_SCHEMA = "block long, level string, bucket int, ratios array<double>"


class _ModelKeyIndex(NamedTuple):
    """A Bloom filter over the model's keys, with the model's bucket count."""

    marks: np.ndarray
    slots: int
    buckets: int

    def questions(self, bigrams: np.ndarray) -> Iterator[tuple[str, pa.RecordBatch]]:
        """Yield each level with the distinct ``keys`` that pass the filter, sorted by ``bucket``."""
        for level, keys in keys_by_level(_unique_keys(bigrams)).items():
            keys = _unique_keys(keys)
            slots = (keys ^ LEVELS.index(level)) % self.slots
            keys = keys[self.marks[slots >> 6] >> (slots & 63) & 1 == 1]
            buckets = (keys % self.buckets).astype(np.min_scalar_type(self.buckets))
            yield level, pack_by_bucket(buckets, {"keys": keys})


def _build_key_index(ratios: LikelihoodRatios) -> _ModelKeyIndex:
    # Use odd moduli so that a bigram's remainder depends on both of its words.
    num_slots = min(ratios.size * FILTER_BITS_PER_RATIO, FILTER_BITS) | 1
    num_buckets = ratios.size // BUCKET_RATIOS | 1
    level_index = F.array_position(F.lit(list(LEVELS)), F.col("level")) - 1
    slots_df = ratios.table.select(
        F.pmod(level_index.bitwiseXOR(F.col("key")), F.lit(num_slots)).alias("slot")
    )
    bitmask = F.expr("bit_or(shiftleft(1L, int(slot % 64)))")
    indices, masks = (
        slots_df.groupBy(F.shiftright("slot", 6)).agg(bitmask).toArrow().columns
    )
    bitset = np.zeros(num_slots // 64 + 1, np.int64)
    bitset[indices.to_numpy()] = masks.to_numpy()
    return _ModelKeyIndex(bitset, num_slots, num_buckets)


def _unique_keys(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return sorted_keys[find_run_starts(sorted_keys)]


def _encode_block(
    slices: list[tuple[pa.Array, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Encode words as frequency ranks, split into byte planes so the high bytes compress well."""
    digests, lengths, codes = zip(*slices)
    num_texts = np.array([sum(map(len, digests))])
    encoded = pc.dictionary_encode(np.concatenate(codes))
    order = np.argsort(-np.bincount(encoded.indices))
    ranks = np.argsort(order).astype(np.uint32)[encoded.indices.to_numpy()]
    byte_planes = ranks[:, None].view(np.uint8).T.tobytes()
    return pa.record_batch(
        {
            "digests": build_list_array(pa.concat_arrays(digests), num_texts),
            "lengths": build_list_array(np.concatenate(lengths), num_texts),
            "words": [len(ranks)],
            "vocabulary": [encoded.dictionary.to_numpy()[order].tobytes()],
            "ranks": [pa.compress(byte_planes, "zstd", asbytes=True)],
        }
    )


def _pack_blocks(
    block_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack texts into compressed blocks of about ``block_words`` words, one row per block."""
    slices, num_words = [], 0
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"]):
            codes, row_indices = encode_words(decode_strings(batch["text"][row_slice]))
            slices.append((batch["digest"][row_slice], np.bincount(row_indices), codes))
            num_words += len(codes)
            if num_words >= block_words:
                yield _encode_block(slices)
                slices, num_words = [], 0
    if slices:
        yield _encode_block(slices)
    release_memory()


def _unpack_word_pairs(block: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Decompress a single block and return its bigrams."""
    num_words, vocabulary, ranks = (block[name][0].as_py() for name in _PACKED_COLUMNS)
    byte_planes = np.frombuffer(
        pa.decompress(ranks, num_words * np.uint32().nbytes, "zstd"), np.uint8
    )
    ranks = byte_planes.reshape(-1, num_words).T.ravel().view(np.uint32)
    return codes_to_bigrams(np.frombuffer(vocabulary, np.uint32)[ranks])


def _build_lookup_requests(
    directory: _ModelKeyIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, block_id in enumerate(batch["block"]):
            for level, requests in directory.questions(
                _unpack_word_pairs(batch.slice(row_index, 1))
            ):
                level_requests = requests.append_column(
                    "level", pa.repeat(level, len(requests))
                )
                yield level_requests.append_column(
                    "block", pa.repeat(block_id, len(requests))
                )
    release_memory()


def _lookup_ratios(asked: pa.Table, stored: pa.Table) -> pa.Table:
    """Return ratios in request order, so keys need not be shuffled back. Missing keys get NaN."""
    values = ratios_by_key(stored).reindex(flatten_lists(asked["keys"])).to_numpy()
    ratios = build_list_array(values, get_list_lengths(asked["keys"]))
    return asked.select(["block", "level", "bucket"]).append_column("ratios", ratios)


def _build_model_subset(
    directory: _ModelKeyIndex, bigrams: np.ndarray, responses: pa.Table
) -> dict[str, pd.Series]:
    """Build the model's ratios for ``bigrams``, by level, from the lookup responses."""
    ratios_by_level = {}
    for level, requests in directory.questions(bigrams):
        level_responses = responses.filter(pc.equal(responses["level"], level)).sort_by(
            "bucket"
        )
        ratios_by_level[level] = pd.Series(
            flatten_lists(level_responses["ratios"]),
            index=flatten_lists(requests["keys"]),
        ).dropna()
    return ratios_by_level


def _fetch_block_ratios(
    table: DataFrame, directory: _ModelKeyIndex, blocks: DataFrame
) -> DataFrame:
    """Look up ratios in the model ``table``, returning one row per block, level and bucket."""
    num_words = blocks.agg(F.sum("words")).first()[0] or 1
    num_buckets = directory.buckets
    num_replicas = math.ceil(num_words / (num_buckets * REPLICA_WORDS))
    requests = blocks.select("block", *_PACKED_COLUMNS).mapInArrow(
        partial(_build_lookup_requests, directory), _REQUEST_SCHEMA
    )
    requests = requests.withColumn(
        "replica", F.pmod(F.hash("block"), F.lit(num_replicas))
    )
    model_df = table.withColumn("bucket", F.pmod("key", F.lit(num_buckets)).cast("int"))
    model_df = model_df.withColumn(
        "replica", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    return _cogroup_without_coalescing(
        requests, model_df, "level", "bucket", "replica"
    ).applyInArrow(_lookup_ratios, _RESPONSE_SCHEMA)


def _cogroup_without_coalescing(left: DataFrame, right: DataFrame, *keys: str):
    """Cogroup without partition coalescing, since packed rows are compute-heavy for their size."""
    num_partitions = get_shuffle_partitions(left)
    left, right = (
        df.repartition(num_partitions, *keys).groupBy(*keys) for df in (left, right)
    )
    return left.cogroup(right)


def score_with_distributed_lookup(
    ratios: LikelihoodRatios, texts: DataFrame, scorer: Scorer
) -> DataFrame:
    """Score each row's ``text`` against the full model, returning its ``digest`` and ``scores``.

    Null text is treated as empty, duplicate rows are preserved, and empty input returns no rows.
    """
    key_index = _build_key_index(ratios)
    rare_ratios = (ratios.rare_word, ratios.rare_stem)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        bigrams = _unpack_word_pairs(block)
        lengths = flatten_lists(block["lengths"])
        model = InMemoryRatios(
            _build_model_subset(key_index, bigrams, responses), *rare_ratios
        )
        scores = scorer(model, bigrams, np.repeat(np.arange(len(lengths)), lengths))
        release_memory()
        return pa.table({"digest": pc.list_flatten(block["digests"]), "scores": scores})

    # Materialize the blocks so that their ids and contents are stable across task retries.
    packed_df = texts.select("digest", "text").mapInArrow(
        partial(_pack_blocks, BLOCK_WORDS), _BLOCK_SCHEMA
    )
    blocks = materialize(packed_df.withColumn("block", F.monotonically_increasing_id()))
    responses = _fetch_block_ratios(ratios.table, key_index, blocks)
    schema = "digest binary, scores array<double>"
    return _cogroup_without_coalescing(blocks, responses, "block").applyInArrow(
        score_block, schema
    )
