"""Interpolated Kneser-Ney models of ordinary and toxic text with a shared backoff distribution.

Each model has three levels, and each level passes its discounted mass to the next:

1. bigrams, by frequency;
2. unigrams, by continuation count (distinct preceding words), so duplicate pages count only once;
3. stems, which generalize a word's statistics to its rare forms.

The remaining mass backs off to the pooled counts of both classes. An n-gram that is too rare to
discriminate between the classes therefore has about the same probability in each.

The discounts do not depend on corpus size, so the models grow with the training data.
"""

import zlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.functions.numbers import sum_columns
from editpulse.llm.batches import decode_strings, iter_row_slices
from editpulse.operators.joins import lookup_join
from editpulse.storage.scratch import materialize

CLASSES = ("ordinary", "toxic")
LEVELS = ("pair", "context", "word", "stem")

STEM_LENGTH = 5

# Absolute discounts per level. Bigrams need a large one because duplicates inflate their counts.
PAIR_DISCOUNT = 10.0
WORD_DISCOUNT = 1.5
STEM_DISCOUNT = 3.0

# Maximum number of ratios (16 bytes each) sent to every task. Above this, tasks receive subsets.
RESIDENT_RATIOS = 2**22

# A word code is the stem hash followed by _OWN_BITS of the word hash; a bigram packs two codes.
_CODE_BITS, _OWN_BITS = 32, 12

_PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_PUNCTUATION_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_END_TOKEN = b" ."


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words.cast("binary").to_numpy(False)), np.uint64)


def encode_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's code and source row index, including an end token for each text."""
    normalized = [
        text.encode().translate(_PUNCTUATION_TO_SPACE) + _END_TOKEN for text in texts
    ]
    tokens = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pa.array(normalized).view(pa.string()))
    )
    words = pc.list_flatten(tokens).dictionary_encode()
    vocab = pc.utf8_lower(words.dictionary)
    stems = _hash_words(pc.utf8_slice_codeunits(vocab, 0, STEM_LENGTH)) >> _OWN_BITS
    codes = (stems << _OWN_BITS | _hash_words(vocab) % 2**_OWN_BITS)[
        words.indices.to_numpy()
    ]
    return codes.astype(np.uint32), pc.list_parent_indices(tokens).to_numpy()


def codes_to_bigrams(codes: np.ndarray) -> np.ndarray:
    """Pack each word code with its predecessor into a bigram key. Expects complete texts."""
    return (np.roll(codes, 1).astype(np.uint64) << _CODE_BITS | codes).view(np.int64)


def extract_bigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigram ending at each word and its source row index."""
    codes, row_indices = encode_words(texts)
    return codes_to_bigrams(codes), row_indices


def keys_by_level(bigrams: np.ndarray) -> dict[str, np.ndarray]:
    """Return each bigram's lookup key at every model level."""
    words = bigrams & (2**_CODE_BITS - 1)
    return dict(
        zip(LEVELS, (bigrams, bigrams >> _CODE_BITS, words, words >> _OWN_BITS))
    )


def ratios_by_key(rows: pa.Table) -> pd.Series:
    return pd.Series(rows["ratio"].to_numpy(), index=rows["key"].to_numpy())


class InMemoryRatios(NamedTuple):
    """Task-local copy of :class:`LikelihoodRatios`, with one key-indexed Series per level."""

    levels: dict[str, pd.Series]
    rare_word: float
    rare_stem: float

    def by_level(self, bigrams: np.ndarray) -> list[np.ndarray]:
        """Return the ratios of each bigram's second word at the bigram, unigram and stem levels."""
        keys = keys_by_level(bigrams)

        def lookup_ratios(level: str, default) -> np.ndarray:
            table = self.levels[level]
            indices = table.index.get_indexer(keys[level])
            return np.where(
                indices < 0, default, table.to_numpy()[indices] if len(table) else 1.0
            )

        stem_ratios = lookup_ratios("stem", self.rare_stem)
        word_ratios = lookup_ratios("word", self.rare_word * stem_ratios)
        return [
            lookup_ratios("pair", lookup_ratios("context", 1.0) * word_ratios),
            word_ratios,
            stem_ratios,
        ]


class LikelihoodRatios:
    """Toxic-to-ordinary likelihood ratios, stored as a table of ``level``, ``key`` and ``ratio``.

    The ``context`` level holds the ratio of backoff weights after a word; ``rare_word`` and
    ``rare_stem`` hold it for the lower levels. ``resident`` is an in-memory copy for tasks, or None
    if the table is too large.
    """

    def __init__(
        self, levels: dict[str, DataFrame], rare_word: float, rare_stem: float
    ):
        level_dfs = (
            df.withColumn("level", F.lit(level)) for level, df in levels.items()
        )
        self.table = materialize(reduce(lambda acc, df: acc.union(df), level_dfs))
        self.rare_word = rare_word
        self.rare_stem = rare_stem
        self.size = self.table.count()
        self.resident = None
        if self.size <= RESIDENT_RATIOS:
            series = {level: self._fetch(level) for level in levels}
            self.resident = InMemoryRatios(series, rare_word, rare_stem)

    def _fetch(self, level: str) -> pd.Series:
        return ratios_by_key(
            self.table.where(F.col("level") == level).drop("level").toArrow()
        )


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for rows in iter_row_slices(texts):
                bigrams, counts = np.unique(
                    extract_bigrams(decode_strings(texts[rows]))[0], return_counts=True
                )
                class_counts = counts * (1 - label), counts * label
                yield pa.record_batch([bigrams, *class_counts], ["key", *CLASSES])


def _count_by_level(examples: DataFrame) -> DataFrame:
    """Aggregate the counts for each ``level`` in a single pass over the bigrams.

    Bigrams whose counts are discounted to zero rely entirely on backoff, so their rows are pruned.
    """
    bigrams = examples.mapInArrow(_count_bigrams, "key long, ordinary long, toxic long")
    stack_expr = f"""stack(3,
        'pair', key, ordinary, toxic,
        'context', shiftright(key, {_CODE_BITS}), ordinary, toxic,
        'word', key & {2**_CODE_BITS - 1}, least(ordinary, 1), least(toxic, 1)
    ) AS (level, key, ordinary, toxic)"""
    stacked = bigrams.groupBy("key").agg(*sum_columns(*CLASSES)).selectExpr(stack_expr)
    filtered = stacked.where(
        (F.col("level") != "pair") | _exceeds_discount(PAIR_DISCOUNT)
    )
    return materialize(filtered.groupBy("level", "key").agg(*sum_columns(*CLASSES)))


def _exceeds_discount(discount: float) -> Column:
    return F.greatest(*CLASSES) > discount


def _with_class_columns(rows: DataFrame, **columns: str) -> DataFrame:
    """Add one column per class for each SQL template, substituting the class name for ``{c}``."""
    for name, sql in columns.items():
        rows = rows.withColumns(
            {f"{name}_{c}": F.expr(sql.format(c=c)) for c in CLASSES}
        )
    return rows


def _estimate_unigrams(counts: DataFrame, discount: float) -> tuple[DataFrame, float]:
    """Add the discounted probability (``own``), subtracted count (``freed``) and ``backoff`` weight.

    Also returns the toxic-to-ordinary ratio of the backoff weights.
    """
    totals = counts.agg(*sum_columns(*CLASSES)).first()
    rows = _with_class_columns(counts, freed=f"least({{c}}, {discount}D)")
    weights = rows.agg(
        *((F.sum(f"freed_{c}") / totals[c]).alias(c) for c in CLASSES)
    ).first()
    for c in CLASSES:
        discounted_prob = (F.col(c) - F.col(f"freed_{c}")) / totals[c]
        rows = rows.withColumns(
            {f"own_{c}": discounted_prob, f"backoff_{c}": F.lit(weights[c])}
        )
    pooled_prob = F.expr("freed_ordinary + freed_toxic") / sum(
        weights[c] * totals[c] for c in CLASSES
    )
    return rows.withColumn("shared", pooled_prob), weights.toxic / weights.ordinary


def _with_lower_order_probs(
    rows: DataFrame, key: Column, lower_order: DataFrame, *columns: str
) -> DataFrame:
    """Join the probabilities from the next lower level on ``key``."""
    lookup = lower_order.selectExpr(
        "key AS lower", *(f"p_{c} AS lower_{c}" for c in CLASSES), *columns
    )
    return lookup_join(
        rows.withColumn("lower", key), lookup, ["lower"], spread_by=["key"]
    )


def _select_ratio(rows: DataFrame, name: str = "p") -> DataFrame:
    return rows.selectExpr("key", f"{name}_toxic / {name}_ordinary AS ratio")


def _compute_bigram_ratios(counts: DataFrame, words: DataFrame) -> dict[str, DataFrame]:
    """Compute likelihood ratios for stored bigrams and backoff weight ratios for their contexts."""
    bigrams = _with_class_columns(
        counts.where("level = 'pair'"), own=f"greatest({{c}} - {PAIR_DISCOUNT}D, 0)"
    )
    bigrams = bigrams.withColumn("context", F.shiftright("key", _CODE_BITS))
    discounted_totals = bigrams.groupBy(F.col("context").alias("key")).agg(
        *sum_columns("own_ordinary", "own_toxic")
    )
    contexts = _with_class_columns(
        materialize(counts.where("level = 'context'").join(discounted_totals, "key")),
        total="greatest({c}, 1)",
        backoff="1 - own_{c} / total_{c}",
    )
    weight_cols = [f"{name}_{c}" for name in ("total", "backoff") for c in CLASSES]
    context_weights = contexts.selectExpr("key AS context", *weight_cols)
    bigrams = lookup_join(bigrams, context_weights, ["context"], spread_by=["key"])

    word_key = F.col("key").bitwiseAND(2**_CODE_BITS - 1)
    second_words = counts.where("level = 'pair'").select(word_key.alias("key"))
    word_probs = materialize(
        lookup_join(words, second_words, ["key"], "left_semi", spread_by=["key"])
    )
    interpolated = "own_{c} / total_{c} + backoff_{c} * lower_{c}"
    bigrams = _with_class_columns(
        _with_lower_order_probs(bigrams, word_key, word_probs), p=interpolated
    )
    return {
        "pair": _select_ratio(bigrams),
        "context": _select_ratio(contexts, "backoff"),
    }


def fit_ratios(examples: DataFrame) -> LikelihoodRatios:
    """Fit both models on the ``text`` column. ``label`` must be 0 or 1, and both must be present."""
    counts = _count_by_level(examples)
    stem_key = F.shiftright("key", _OWN_BITS)
    words, rare_word = _estimate_unigrams(counts.where("level = 'word'"), WORD_DISCOUNT)
    discount_sums = (F.sum(f"freed_{c}").alias(c) for c in CLASSES)
    stems = words.groupBy(stem_key.alias("key")).agg(
        *discount_sums, F.sum("shared").alias("of_stem")
    )
    stems, rare_stem = _estimate_unigrams(materialize(stems), STEM_DISCOUNT)
    stems = _with_class_columns(stems, p="own_{c} + backoff_{c} * shared")
    words = _with_lower_order_probs(words, stem_key, stems, "of_stem")
    words = _with_class_columns(
        words, p="own_{c} + backoff_{c} * lower_{c} * shared / of_stem"
    )
    levels = _compute_bigram_ratios(counts, words) | {
        "word": _select_ratio(words.where(_exceeds_discount(WORD_DISCOUNT))),
        "stem": _select_ratio(stems.where(_exceeds_discount(STEM_DISCOUNT))),
    }
    return LikelihoodRatios(levels, rare_word, rare_stem)
