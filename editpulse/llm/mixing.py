"""Temperature-based sampling of data sources, using only native Spark expressions.

A source's weight is its share of all tokens raised to an exponent, then normalised. An exponent of
1 preserves the natural proportions, and 0 weights all sources uniformly.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.llm.columns import (
    collapse_duplicates,
    expand_duplicates,
    unpack_row,
    pack_row,
)
from editpulse.operators.joins import lookup_join
from editpulse.storage.scratch import materialize

_BISECTION_STEPS = 48


@dataclass(frozen=True)
class MixTarget:
    """Mixture constraints. The exponent is lowered to reach ``entropy``, within ``max_epochs``."""

    # Target entropy of the weights in bits. Defaults to halfway between natural and uniform.
    entropy: float | None = None
    # Maximum number of passes over a source. Takes precedence over the budget.
    max_epochs: float = 4.0
    # Total number of tokens to sample. Defaults to the size of the corpus.
    budget: int | None = None

    def __post_init__(self):
        if self.max_epochs <= 0 or (self.budget or 0) < 0:
            raise ValueError("max_epochs must be positive, and budget not negative")


def _sum_over_sources(term: Callable[[Column], Column]) -> Column:
    """Sum ``term`` applied to each source's token count."""
    return F.aggregate(
        "sizes", F.lit(0.0), lambda acc, x: acc + x.sources * term(x.tokens)
    )


def _normalizing_constant(exponent: Column) -> Column:
    return _sum_over_sources(lambda tokens: tokens**exponent)


def _entropy(exponent: Column) -> Column:
    weighted_sum = _sum_over_sources(lambda tokens: tokens**exponent * F.log2(tokens))
    return F.log2(
        _normalizing_constant(exponent)
    ) - exponent * weighted_sum / _normalizing_constant(exponent)


def with_source_weights(
    source_sizes: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``quota`` columns to sources with ``tokens`` > 0.

    The bisection runs on a single row holding the distinct source sizes. There are fewer than
    sqrt(2 * total tokens) of these, regardless of the number of sources.
    """
    source_sizes = source_sizes.filter("tokens > 0")
    size_counts = source_sizes.groupBy("tokens").agg(F.count("*").alias("sources"))
    histogram = size_counts.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("sizes")
    )

    natural, uniform = F.lit(1.0), F.lit(0.0)
    default_entropy = (_entropy(natural) + _entropy(uniform)) / 2
    target_entropy = (
        default_entropy if target.entropy is None else F.lit(float(target.entropy))
    )
    budget = (
        _normalizing_constant(natural)
        if target.budget is None
        else F.lit(float(target.budget))
    )
    inputs = histogram.filter("size(sizes) > 0").withColumns(
        {"goal": target_entropy, "budget": budget}
    )

    def bisect(upper: Column, step: Column) -> Column:
        middle = upper - F.pow(0.5, step)
        epochs = (
            F.col("budget")
            * F.col("sizes")[0].tokens ** (middle - 1)
            / _normalizing_constant(middle)
        )
        should_lower = (_entropy(middle) < F.col("goal")) & (
            epochs <= target.max_epochs
        )
        return F.when(should_lower, middle).otherwise(upper)

    steps = F.sequence(F.lit(1), F.lit(_BISECTION_STEPS))
    solved = inputs.withColumn("exponent", F.aggregate(steps, natural, bisect))
    solution = solved.select(
        "exponent", _normalizing_constant(F.col("exponent")), "budget"
    ).first()
    exponent, normalizer, token_budget = solution or (1.0, 1.0, 0.0)

    weight = F.pow("tokens", exponent) / normalizer
    quota = F.least(
        F.round(weight * token_budget), F.col("tokens") * target.max_epochs
    ).cast("long")
    return source_sizes.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def _join_by_source(
    df: DataFrame, lookup: DataFrame, *keys: str, spread_by: str
) -> DataFrame:
    return lookup_join(
        df, lookup, ["source", *keys], spread_by=[spread_by], null_safe=True
    )


def _schedule_blocks(blocks: DataFrame, target: MixTarget, seed: int) -> DataFrame:
    """Return the blocks to sample per ``epoch``, with the source's remaining quota as ``room``."""
    source_sizes = blocks.groupBy("source").agg(F.sum("block_tokens").alias("tokens"))
    weights = materialize(with_source_weights(source_sizes, target).filter("quota > 0"))
    epochs = F.expr("explode(sequence(0, int((quota - 1) div tokens)))")
    epoch_blocks = _join_by_source(blocks, weights, spread_by="block").withColumn(
        "epoch", epochs
    )

    sort_key = F.xxhash64(F.lit(seed), "source", "epoch", "block")
    epoch_window = Window.partitionBy("source", "epoch").orderBy(sort_key, "block")
    preceding_tokens = F.sum("block_tokens").over(epoch_window) - F.col("block_tokens")
    scheduled = epoch_blocks.withColumn(
        "room", F.expr("quota - epoch * tokens") - preceding_tokens
    )
    position = "1 - (room - least(room, block_tokens) / 2) / quota AS position"
    return scheduled.filter("room > 0").selectExpr(
        "source", "block", "epoch", "weight", "block_tokens", "room", position
    )


def _fill_remaining_quota(last_blocks: DataFrame) -> DataFrame:
    """Trim each source's last block to its remaining quota. Duplicates are shuffled as one row."""
    window = Window.partitionBy("source").orderBy("lot", "digest")
    tokens = F.col("n_tokens") * F.col("copies")
    with_offsets = collapse_duplicates(last_blocks).withColumn(
        "earlier", F.sum(tokens).over(window) - tokens
    )
    trimmed = with_offsets.withColumn(
        "copies", F.expr("least(copies, (room - earlier) div n_tokens)")
    )
    return expand_duplicates(trimmed).select(*last_blocks.columns)


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample documents, one row per draw, adding ``n_tokens``, ``weight``, ``epoch``, ``position``.

    A source's documents are hashed into blocks, and each epoch iterates over a new permutation of
    them until the quota is exhausted. The last block is truncated at a document boundary, so a
    source never exceeds its quota and falls short by less than one document. Reading in order of
    ``position``, from 0 to 1, keeps the sources interleaved according to their weights.

    ``tokens`` gives a row's token count and defaults to its word count. Rows with no tokens, such
    as null texts, are never sampled. Null is treated as a regular source, keys may be null, and
    duplicate rows count separately. The four added columns overwrite existing columns of the same
    name. Empty input returns no rows.

    A source of n documents has sqrt(n) blocks, so no window partition holds much more than sqrt(n)
    rows. As long as the schedule can be broadcast, only the texts of each source's last block are
    shuffled.
    """
    token_count = F.regexp_count(text, F.lit(r"\S+")) if tokens is None else tokens
    df = docs.select(
        pack_row(),
        F.col(source).alias("source"),
        F.xxhash64(F.lit(seed), key, text).alias("lot"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("n_tokens"),
    )
    block_counts = materialize(
        df.groupBy("source").agg(F.ceil(F.sqrt(F.count("*"))).alias("blocks"))
    )
    df = _join_by_source(df, block_counts, spread_by="lot").withColumn(
        "block", F.pmod("lot", "blocks")
    )
    blocks = df.groupBy("source", "block").agg(F.sum("n_tokens").alias("block_tokens"))
    schedule = materialize(_schedule_blocks(materialize(blocks), target, seed))

    has_tokens = (
        F.col("row")[text].rlike(r"\S") if tokens is None else F.col("n_tokens") > 0
    )
    full_blocks, last_blocks = (
        _join_by_source(
            df.filter(has_tokens), schedule.filter(condition), "block", spread_by="lot"
        )
        for condition in ("block_tokens <= room", "block_tokens > room")
    )
    sampled = full_blocks.unionByName(_fill_remaining_quota(last_blocks))
    return unpack_row(sampled, "n_tokens", "weight", "epoch", "position")
