"""Toxicity scoring based on the likelihood ratio of a toxic and a non-toxic language model."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.batches import flatten_lists, build_list_array, iter_string_batches
from editpulse.llm.columns import row_digest, unpack_row, pack_row
from editpulse.llm.excerpts import score_with_distributed_lookup
from editpulse.llm.kneser_ney import (
    LikelihoodRatios,
    InMemoryRatios,
    fit_ratios,
    extract_bigrams,
)
from editpulse.operators.joins import lookup_join
from editpulse.storage.scratch import materialize

# Mixture weight of the toxic model, since even toxic text is mostly non-toxic language. Small
# differences between the models then carry little weight compared with strongly indicative words.
TOXIC_SHARE = 0.002

# One in this many examples is held out from training to calibrate the scores.
CALIBRATION_STEP = 5

# L2 penalty that shrinks each level's weight towards 1, which matters when there are few examples.
_RIDGE_PENALTY = 0.5

# Bigrams, unigrams and stems.
_NUM_LEVELS = 3


def _mean_log_ratios(
    ratios: InMemoryRatios, pairs: np.ndarray, owners: np.ndarray
) -> pa.ListArray:
    log_ratios = (
        np.log1p(TOXIC_SHARE * (level_ratios - 1))
        for level_ratios in ratios.by_level(pairs)
    )
    means = np.array(
        [np.bincount(owners, log_ratio) for log_ratio in log_ratios]
    ) / np.bincount(owners)
    return build_list_array(means.T.ravel(), np.full(means.shape[1], _NUM_LEVELS))


def _compute_log_ratios_in_memory(ratios: InMemoryRatios, df: DataFrame) -> DataFrame:
    @F.arrow_udf("array<double>")
    def mean_log_ratios_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_string_batches(batches):
            yield _mean_log_ratios(ratios, *extract_bigrams(texts))

    return df.withColumn("gains", mean_log_ratios_udf("text"))


def _compute_log_ratios_by_join(ratios: LikelihoodRatios, df: DataFrame) -> DataFrame:
    """Compute mean log-likelihood ratios with joins, which supports models of any size."""
    with_digest = df.withColumn("digest", F.expr("unhex(md5(coalesce(text, '')))"))
    scored = score_with_distributed_lookup(ratios, with_digest, _mean_log_ratios)
    log_ratios = materialize(
        scored.groupBy("digest").agg(F.first("scores").alias("gains"))
    )
    return lookup_join(with_digest, log_ratios, ["digest"], spread_by=[row_digest()])


def _with_evidence(ratios: LikelihoodRatios, docs: DataFrame, text: str) -> DataFrame:
    """Return each ``row`` with its per-word toxic vs. non-toxic log-likelihood ratio at each level.

    These ``evidence`` values are compressed with asinh so that a few extreme examples do not
    dominate the calibration.
    """
    df = docs.select(pack_row(), F.col(text).alias("text"))
    in_memory = ratios.resident
    df = (
        _compute_log_ratios_in_memory(in_memory, df)
        if in_memory
        else _compute_log_ratios_by_join(ratios, df)
    )
    evidence = F.transform("gains", lambda log_ratio: F.asinh(log_ratio / TOXIC_SHARE))
    return df.select("row", evidence.alias("evidence"))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


@dataclass(frozen=True)
class ToxicityModel:
    """Likelihood ratios of the two language models, and weights that map them to a probability."""

    ratios: LikelihoodRatios | None
    weights: np.ndarray | None

    def score(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add a ``score`` column with the probability that the text as a whole is toxic.

        Null text is scored as empty, and duplicate rows are preserved. An existing ``score`` column
        is overwritten. No shuffle is needed as long as the models are small enough to broadcast.
        """
        if self.ratios is None:
            return docs.withColumn("score", F.lit(0.0))
        *coefficients, intercept = self.weights.tolist()
        terms = F.zip_with(
            "evidence", F.lit(coefficients), lambda feature, coef: feature * coef
        )
        logit = F.aggregate(terms, F.lit(intercept), lambda acc, term: acc + term)
        df = _with_evidence(self.ratios, docs, text)
        return unpack_row(df.withColumn("score", 1 / (1 + F.exp(-logit))), "score")


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression using Newton's method and Platt's label smoothing."""
    num_non_toxic, num_toxic = np.bincount(labels, minlength=2)
    targets = np.where(
        labels, (num_toxic + 1) / (num_toxic + 2), 1 / (num_non_toxic + 2)
    )
    ridge = np.diag([_RIDGE_PENALTY] * (features.shape[1] - 1) + [0])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = (weights - 1) @ ridge @ (weights - 1) / 2
        return (np.logaddexp(0, logits) - targets * logits).sum() + penalty

    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probabilities = _sigmoid(features @ weights)
        hessian = (features.T * probabilities * (1 - probabilities)) @ features + ridge
        step = np.linalg.solve(
            hessian, features.T @ (targets - probabilities) - ridge @ (weights - 1)
        )
        weights = min(
            (weights + step * step_size for step_size in (1, 1 / 4, 1 / 32, 0)),
            key=loss,
        )
    return weights


def _calibrate(
    ratios: LikelihoodRatios, examples: DataFrame, max_rows: int
) -> np.ndarray:
    """Fit the calibration weights: one coefficient per level, followed by the intercept."""
    with_evidence = _with_evidence(ratios, examples, "text").select(
        "row.lot", "row.label", "evidence"
    )
    sample = (
        materialize(with_evidence)
        .distinct()
        .orderBy("lot", "label")
        .limit(max_rows)
        .toArrow()
    )
    features = np.column_stack(
        [
            flatten_lists(sample["evidence"]).reshape(-1, _NUM_LEVELS),
            np.ones(len(sample)),
        ]
    )
    return _fit_logistic_regression(features, sample["label"].to_numpy())


def fit_toxicity(
    examples: DataFrame,
    *,
    text: str = "text",
    label: str = "toxic",
    calibration_rows: int = 200_000,
) -> ToxicityModel:
    """Fit a toxicity model on the examples whose ``label`` is 0 or 1.

    The language models are trained on 80% of the examples. Scores are calibrated on the distinct
    texts of the held-out 20%, sampled down to at most ``calibration_rows``. If either split lacks a
    class, all examples are used for both. Without examples of both classes, every text scores 0.

    Other labels, including null, and other columns are ignored. Null text is treated as empty.
    """
    labelled = examples.select(
        F.col(text).alias("text"),
        F.col(label).cast("int").alias("label"),
        F.xxhash64(text).alias("lot"),
    ).filter("label IN (0, 1)")
    # Split by text hash so that duplicates cannot leak from training into calibration.
    is_holdout = F.pmod("lot", F.lit(CALIBRATION_STEP)) == 0
    label_splits = labelled.select("label", is_holdout).distinct().collect()
    if len({row.label for row in label_splits}) < 2:
        return ToxicityModel(None, None)
    train = labelled.filter(~is_holdout)
    holdout = labelled.filter(is_holdout)
    if len(label_splits) < 4:
        train = holdout = labelled
    ratios = fit_ratios(train.select("text", "label"))
    return ToxicityModel(ratios, _calibrate(ratios, holdout, calibration_rows))


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join ``text`` to labels on ``doc_id``. A document is ``toxic`` if any of its labels is."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    return lookup_join(
        docs.select("doc_id", "text"), doc_labels, ["doc_id"], spread_by=["text"]
    )
