"""Exact Jaccard similarity join of documents on their word shingles.

Posting lists are grouped by their token's anchor. Similar documents share most anchors, so each set
is shuffled to only a few tasks, where it is co-located with sets whose results it can reuse.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.columns import deduplicate_by_key, unpack_row, pack_row
from editpulse.llm.links import (
    assign_chunk,
    all_chunk_ids,
    deduplicate_by_fingerprint,
    join_tiles,
    unite,
    with_chunks,
    with_component,
)
from editpulse.llm.shingles import build_token_sets
from editpulse.llm.skipping import SkippingJoin
from editpulse.operators.graphs import connected_components
from editpulse.operators.joins import lookup_join
from editpulse.storage.scratch import materialize

# Target capacity of a posting list chunk, in sets or in total tokens.
CHUNK_SETS = 1024
CHUNK_TOKENS = 2**18

# The tree join covers every pair in lists of up to two chunks, so only longer ones need skew handling.
_SKEWED_LIST_CONDITION = "chunks > 2"
_BANDS_PER_DOUBLING = 2


def _find_matching_pairs(
    threshold: Fraction,
    anchor: int,
    sets: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
) -> pa.Table:
    """Return all pairs in a tile that meet the similarity threshold."""
    ids = sets["id"].to_numpy()
    sizes = sets["size"].to_numpy()
    results = [np.empty((4, 0), np.int64)]
    for probe, matches, overlaps in SkippingJoin(
        sets, anchor, right, threshold
    ).answers(left):
        pair_ids = np.minimum(ids[probe], ids[matches]), np.maximum(
            ids[probe], ids[matches]
        )
        results.append(
            np.stack([*pair_ids, overlaps, sizes[probe] + sizes[matches] - overlaps])
        )
    min_ids, max_ids, overlaps, union_sizes = np.hstack(results)
    return pa.table(
        {"doc_id": min_ids, "other_id": max_ids, "similarity": overlaps / union_sizes}
    )


def _build_spanning_forest(
    threshold: Fraction,
    anchor: int,
    sets: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
) -> pa.Table:
    """Return at most one edge per set, preserving the connected components of a tile's matches."""
    ids = sets["id"].to_numpy()
    roots = ids.copy()
    for probe, matches, _ in SkippingJoin(sets, anchor, right, threshold).answers(left):
        unite(roots, probe, matches)
    return pa.table({"id": ids, "root": roots}).filter(ids != roots)


def _prune_skewed_lists(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop sets that cannot match any set size in their skewed posting list, and flag the hubs.

    Each list's set sizes are bucketed into at most a few dozen bands; a ``hub`` is the smallest set
    in a band. Among sets that share only one passage, each matches either a hub or nothing.
    """
    skewed = entries.filter(_SKEWED_LIST_CONDITION)
    bands = skewed.groupBy("list", F.floor(F.log2("size") * _BANDS_PER_DOUBLING)).agg(
        F.expr("min(struct(size, id))").withField("most", F.max("size")).alias("band")
    )
    bands_by_list = materialize(
        bands.groupBy("list").agg(F.collect_list("band").alias("bands"))
    )

    # A match in this list can only overlap on the suffix starting at the set's first token in it.
    suffix_weights = "slice(weights, int(array_position(anchors, list)), size(weights))"
    max_overlap = f"aggregate({suffix_weights}, 0L, (total, weight) -> total + weight)"
    numerator, denominator = threshold.as_integer_ratio()
    min_size = f"array_min(filter(bands, band -> band.most * {denominator} >= size * {numerator}).size)"
    may_match = f"(size + {min_size}) * {numerator} <= {max_overlap} * {numerator + denominator}"
    with_bands = lookup_join(entries, bands_by_list, ["list"], "left", spread_by=["id"])
    candidates = with_bands.filter(f"bands IS NULL OR {may_match}")
    return candidates.withColumn("hub", F.expr("array_contains(bands.id, id)")).drop(
        "bands"
    )


class JaccardJoin:
    """Match documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``width``
    words yields one shingle. Null or blank text yields none and matches nothing. Rows are
    deduplicated by ``key``, keeping the maximum text, and rows with a null key are excluded.
    Other columns are ignored, and empty input produces empty results.

    Documents with identical sets are joined once, under their minimum id; ``members`` maps each
    ``id`` that may have a match to this ``representative``.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        width: int = 5,
        threshold: float = 0.75,
    ):
        if width < 1 or not 0.01 <= threshold <= 1:
            raise ValueError("width must be positive, and threshold between 0.01 and 1")
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        projected = docs.select(
            F.col(key).cast("long").alias("id"), F.col(text).alias("text")
        )
        self._texts = deduplicate_by_key(
            projected.filter("id IS NOT NULL"), "id", "text"
        )
        self._sets = build_token_sets(self._texts, width, self._threshold)

        # A set with a unique shingle cannot be an exact duplicate of another set.
        fingerprint = (
            "struct(anchors[0], xxhash64(tokens, if(shared < size, id, NULL)))"
        )
        candidates = self._sets.filter("size(anchors) > 0")
        distinct, self.members = deduplicate_by_fingerprint(
            candidates.withColumn("fingerprint", F.expr(fingerprint)).drop("shared")
        )
        entries = with_chunks(
            distinct.withColumn("list", F.explode(F.array_distinct("anchors"))),
            F.greatest(F.size("tokens") / CHUNK_TOKENS, F.lit(1 / CHUNK_SETS)),
        )
        self._entries = _prune_skewed_lists(entries, self._threshold)

    def pairs(self) -> DataFrame:
        """Return matching representatives as ``doc_id`` < ``other_id``, with their ``similarity``."""
        schema = "doc_id long, other_id long, similarity double"
        join_fn = partial(_find_matching_pairs, self._threshold)
        return join_tiles(self._entries, all_chunk_ids(), join_fn, schema)

    def groups(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its minimum reachable id.

        Pairs are not enumerated, so the cost is linear in the size of a large group of near
        duplicates or of texts that share one passage. A posting list's chunks are first joined
        with its hubs and along a binary tree. Only sets that remain outside the list's largest
        component are then compared with all others.
        """
        tree = "array(chunk, shiftright(chunk - 1, 1), 2 * chunk + 1, 2 * chunk + 2)"
        neighbours = F.expr(f"filter({tree}, other -> other >= 0 AND other < chunks)")
        target_chunks = F.when(F.col("hub"), all_chunk_ids()).otherwise(
            F.array("chunk")
        )
        entries = self._entries.withColumn("chunk", F.explode(target_chunks))
        components = connected_components(self._edges(entries, neighbours))
        if (remaining := self._remaining_edges(components)) is not None:
            components = connected_components(components.union(remaining))

        member_components = with_component(self.members, components)
        documents = self._texts.select("id").join(self._sets, "id", "left")
        return documents.join(member_components, "id", "left").selectExpr(
            "id AS doc_id",
            "coalesce(size, 0) AS n_shingles",
            "coalesce(component_id, id) AS component_id",
        )

    def _edges(self, entries: DataFrame, partners: Column) -> DataFrame:
        join_fn = partial(_build_spanning_forest, self._threshold)
        return join_tiles(entries, partners, join_fn, "id long, root long")

    def _remaining_edges(self, components: DataFrame) -> DataFrame | None:
        """Join each skewed list with its sets outside the largest component; None if none exist."""
        skewed = self._entries.filter(_SKEWED_LIST_CONDITION).withColumn(
            "representative", F.col("id")
        )
        entry_components = with_component(skewed, components)
        component_sizes = entry_components.groupBy(
            "list", "chunks", "component_id"
        ).count()
        list_stats = component_sizes.groupBy("list", "chunks").agg(
            F.expr("max(struct(count, component_id)).component_id AS largest"),
            F.expr("int(ceil(chunks * (1 - max(count) / sum(count)))) AS stray_chunks"),
        )
        unresolved_lists = materialize(
            list_stats.filter("stray_chunks > 0").drop("chunks")
        )
        if unresolved_lists.isEmpty():
            return None

        # Sets outside the largest component get negative chunk ids, which pair with every chunk.
        outside_largest = F.col("component_id") != F.col("largest")
        chunk = F.when(outside_largest, -1 - assign_chunk("stray_chunks")).otherwise(
            F.col("chunk")
        )
        entries = lookup_join(
            entry_components, unresolved_lists, ["list"], spread_by=["id"]
        )
        partners = F.expr("sequence(-stray_chunks, if(chunk < 0, chunks - 1, -1))")
        return self._edges(entries.withColumn("chunk", chunk), partners)


def drop_near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", **similarity
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group; see :class:`JaccardJoin`.

    Rows with a null id or no words match nothing, so they are retained.
    """
    groups = JaccardJoin(docs, key=key, text=text, **similarity).groups()
    duplicate_ids = materialize(
        groups.filter("doc_id != component_id").select("doc_id")
    )
    packed = deduplicate_by_key(docs, key, text).select(
        pack_row(), F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")
    )
    return unpack_row(
        lookup_join(packed, duplicate_ids, ["doc_id"], "left_anti", spread_by=["text"])
    )
