"""Task-local set similarity join with index-level and answer-level skipping.

Both techniques are from Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in
Exact Set Similarity Join" (2017).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from editpulse.llm.batches import (
    flatten_lists,
    get_list_lengths,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

_UNKNOWN = -1


def _composite_key(major: np.ndarray, minor: np.ndarray | int) -> np.ndarray:
    """Pack two integers into a single key that sorts like ``(major, minor)``."""
    return (major << 36) + minor


class SkippingJoin:
    """Join sets from :func:`~editpulse.llm.shingles.build_token_sets` on one anchor's tokens.

    The inverted index maps each such token to a posting list of the ``indexed`` sets whose prefix
    contains it. Each list is split into blocks by set size, and each block is sorted by token
    position.
    """

    def __init__(
        self, sets: pa.Table, anchor: int, indexed: np.ndarray, threshold: Fraction
    ):
        self.numerator, self.denominator = threshold.as_integer_ratio()
        self.indexed = indexed
        self.sizes = sets["size"].to_numpy()
        self.entries_read = self.overlaps_derived = 0

        lengths = get_list_lengths(sets["tokens"])
        weights = flatten_lists(sets["weights"])
        self.offsets = lengths_to_offsets(lengths)
        set_indices = np.repeat(np.arange(len(sets)), lengths)
        _, first_indices, self.tokens = np.unique(
            flatten_lists(sets["tokens"]), True, True
        )
        self.weights = weights[first_indices]
        self.holders = np.zeros((len(first_indices), len(sets) // 8 + 1), np.uint8)
        np.add.at(
            self.holders,
            (self.tokens, set_indices >> 3),
            (1 << (set_indices & 7)).astype(np.uint8),
        )

        weight_offsets = lengths_to_offsets(weights)
        self.remaining = (
            weight_offsets[self.offsets[1:]][set_indices] - weight_offsets[:-1]
        )
        self.prefixes = get_list_lengths(sets["anchors"])
        self.listed = np.zeros(len(set_indices), bool)
        self.listed[concat_ranges(self.offsets[:-1], self.prefixes)] = (
            flatten_lists(sets["anchors"]) == anchor
        )
        self._build_index(
            set_indices, np.flatnonzero(self.listed & indexed[set_indices])
        )

    def _build_index(self, set_indices: np.ndarray, entries: np.ndarray) -> None:
        tokens = self.tokens[entries]
        sizes = self.sizes[set_indices[entries]]
        positions = sizes - self.remaining[entries]
        order = np.lexsort([positions, sizes, tokens])
        keys = _composite_key(tokens, sizes)[order]
        self.block_starts = find_run_starts(keys)
        self.block_keys, self.block_sizes = (
            keys[self.block_starts],
            sizes[order][self.block_starts],
        )
        self.entry_keys = _composite_key(
            np.searchsorted(self.block_keys, keys), positions[order]
        )
        self.entry_sets = set_indices[entries][order]

    def answers(
        self, is_probe: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(probe, matches, overlaps)`` for each probe set with at least one match.

        A pair is reported once, and only under the anchor of its first common token.
        """
        order = np.lexsort([self.tokens[self.offsets[:-1]], self.sizes])
        is_eligible = self.indexed & ~is_probe
        previous_probe = None
        overlap_cache = np.full(len(order), _UNKNOWN)
        for probe in order[is_probe[order]]:
            candidates = self._candidates(probe, is_eligible)
            is_eligible[probe] = self.indexed[probe]
            if not len(candidates):
                continue
            overlaps = self._overlaps(
                probe, candidates, previous_probe, overlap_cache[candidates]
            )
            previous_probe = probe
            overlap_cache = np.full(len(order), _UNKNOWN)
            overlap_cache[candidates] = overlaps
            is_match = overlaps >= self._needed(
                self.sizes[probe] + self.sizes[candidates]
            )
            if is_match.any():
                yield probe, candidates[is_match], overlaps[is_match]

    def _needed(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the minimum overlap two sets need to reach the similarity threshold."""
        return -(-size_sums * self.numerator // (self.numerator + self.denominator))

    def _tokens_of(self, set_index: int) -> np.ndarray:
        return self.tokens[self.offsets[set_index] : self.offsets[set_index + 1]]

    def _holds(self, tokens: np.ndarray, set_indices: np.ndarray) -> np.ndarray:
        """Return a token-by-set membership matrix, with 1 where the set contains the token."""
        return (
            self.holders[tokens][:, set_indices >> 3]
            >> (set_indices & 7).astype(np.uint8)
            & 1
        )

    def _candidates(self, probe: int, is_eligible: np.ndarray) -> np.ndarray:
        """Find candidates, applying a length filter to blocks and a position filter within each."""
        probe_size = self.sizes[probe]
        prefix = self.offsets[probe] + np.arange(self.prefixes[probe])
        probe_entries = prefix[self.listed[prefix]]
        min_size = -(-probe_size * self.numerator // self.denominator)
        max_sizes = (
            self.remaining[probe_entries]
            * (self.numerator + self.denominator)
            // self.numerator
            - probe_size
        )
        start_blocks = np.searchsorted(
            self.block_keys, _composite_key(self.tokens[probe_entries], min_size)
        )
        end_blocks = np.searchsorted(
            self.block_keys,
            _composite_key(self.tokens[probe_entries], max_sizes),
            "right",
        )
        blocks = concat_ranges(start_blocks, end_blocks - start_blocks)

        sizes = self.block_sizes[blocks]
        starts = self.block_starts[blocks]
        max_positions = sizes - self._needed(probe_size + sizes)
        ends = np.searchsorted(
            self.entry_keys, _composite_key(blocks, max_positions), "right"
        )
        entries = self.entry_sets[concat_ranges(starts, ends - starts)]
        self.entries_read += len(entries)

        candidates = np.flatnonzero(
            np.bincount(entries, minlength=len(is_eligible)) * is_eligible
        )
        first_common = self._holds(self.tokens[prefix], candidates).argmax(axis=0)
        return candidates[self.listed[prefix[first_common]]]

    def _overlaps(
        self,
        probe: int,
        candidates: np.ndarray,
        previous_probe: int | None,
        cached_overlaps: np.ndarray,
    ) -> np.ndarray:
        """Compute overlaps, incrementally from those of ``previous_probe`` when that is cheaper."""
        probe_tokens = self._tokens_of(probe)
        overlaps = cached_overlaps.copy()
        missing = cached_overlaps == _UNKNOWN
        if not missing.all():
            changed_tokens = np.setxor1d(
                probe_tokens, self._tokens_of(previous_probe), assume_unique=True
            )
            if len(changed_tokens) < len(probe_tokens):
                is_added = self._holds(changed_tokens, np.array([probe]))[:, 0]
                deltas = np.where(
                    is_added,
                    self.weights[changed_tokens],
                    -self.weights[changed_tokens],
                )
                overlaps[~missing] += deltas @ self._holds(
                    changed_tokens, candidates[~missing]
                )
                self.overlaps_derived += np.count_nonzero(~missing)
            else:
                missing[:] = True
        overlaps[missing] = self.weights[probe_tokens] @ self._holds(
            probe_tokens, candidates[missing]
        )
        return overlaps
